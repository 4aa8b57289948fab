"""Backfill every missing month of a date range.

1. Pending fruit-month slices: months of the range without landed telemetry of that fruit.
2. Weather: landed hourly weather merged with fetched revisions, soil
   temperature filled, resampled to a one-minute grid and landed by month.
3. Ledger: every month with movements runs in turn from the state its
   predecessor saved; events, closed lots and states land in one table each.
4. Raw telemetry: the fruit-months that the landed table still lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.functions.columns import month_start
from reefer.operators import lookups, weather
from reefer.plans.ledger import run_months
from reefer.sources.sinks import current_version, read_table, replace_slices

SLICE = ["fruit_type", "month"]


def land_raw_slices(telemetry: DataFrame, path: str) -> None:
    """Land raw telemetry partitioned by fruit and month (yyyy-MM); reruns replace only their slices."""
    replace_slices(telemetry.withColumn("month", F.date_format("datetime", "yyyy-MM")), path,
                   SLICE, ["plant_id", "room_id", "datetime"])


def land_missing_slices(telemetry: DataFrame, path: str) -> None:
    """Land the fruit-months of ``telemetry`` that the table at ``path`` lacks; the others are not touched."""
    by_slice = telemetry.withColumn("month", F.date_format("datetime", "yyyy-MM"))
    spark = telemetry.sparkSession
    if current_version(spark, path):
        by_slice = by_slice.join(read_table(spark, path).select(*SLICE).distinct(), SLICE, "left_anti")
    land_raw_slices(by_slice.select(telemetry.columns), path)


def prepare_weather(satellite: DataFrame, payloads: DataFrame) -> DataFrame:
    """Hourly weather with the latest revisions, soil filled, on a one-minute grid that is dealt out by time."""
    base = weather.as_weather_table(satellite)
    merged = weather.merge_revisions(base, weather.latest_revision(weather.payload_rows(payloads)))
    filled = weather.fill_soil_temperature(merged.select("plant_id", "datetime", "TSOIL_54CM"))
    hourly = merged.drop("TSOIL_54CM", "fetched_at", "request_id", "source").join(
        filled.select("plant_id", "datetime", F.col("t_soil_54cm").alias("TSOIL_54CM")), ["plant_id", "datetime"])
    return weather.minute_grid(hourly, by_time=True)


def months_of(movements: DataFrame, start: str, end: str) -> list[str]:
    """First days of the months of [start, end] that have movements, in order."""
    month = month_start("ts")
    inside = movements.select(month.alias("month")).where(F.col("month").between(start, end)).distinct()
    return sorted(str(r["month"]) for r in inside.collect())


def run_backfill(tables: dict[str, DataFrame], root: str, start: str, end: str) -> DataFrame:
    """Run the backfill below ``root``; returns the pending slices with what was landed for each.

    ``start`` is the first day of a month.  A second run lands no telemetry
    and replaces every other slice by equal rows.
    """
    pending = lookups.pending_months(tables["telemetry"].select("fruit_type", "datetime"), tables["products"], start, end)
    grid = prepare_weather(tables["satellite"], tables["weather_payloads"]).withColumn(
        "month", F.date_format("datetime", "yyyy-MM"))
    grid = replace_slices(grid, f"{root}/weather_minute", ["month"], ["plant_id", "datetime"], dealt=True)
    land_missing_slices(tables["telemetry"], f"{root}/raw_telemetry")
    out = pending.withColumn("month", F.date_format("month_start", "yyyy-MM")).join(
        grid.groupBy("month").agg(F.count(F.lit(1)).alias("weather_grid_rows")), "month", "left")
    months, events = months_of(tables["movements"], start, end), F.lit(0).cast("long")
    if months:
        ledger = run_months(tables["ledger_state"], tables["movements"], root, months)
        out = out.join(ledger.events.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("events")), SLICE, "left")
        events = F.coalesce("events", events)
    return out.select("fruit_type", "month_start", "month_end",
                      F.coalesce("weather_grid_rows", F.lit(0)).alias("weather_grid_rows"), events.alias("ledger_events"))
