"""Incremental and streaming jobs over the raw folder, plus raw slice landing and the backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.jobs.ledger import SEASON, season_movements
from reefer.operators.staging import TELEMETRY_STAGED
from reefer.plans.backfill import land_raw_slices, run_backfill
from reefer.plans.monthly import load_month, load_report
from reefer.plans.weather import create_weather_table, read_weather_table
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan, stream_path
from reefer.sources.schemas import TELEMETRY, WEATHER_MEASURES
from reefer.sources.sinks import read_table
from reefer.streaming.ingest import ingest_telemetry
from reefer.streaming.weather import run_weather_stream

STAGED_COLUMNS = [b for _, b in TELEMETRY_STAGED] + ["cooling_call", "humidifier_call", "fruit_type"]
BACKFILL_RANGE = ("2024-10-01", "2025-03-31")
LOAD_MONTH = "2025-03-01"


def telemetry_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stage the landed telemetry files, then run again as after a stop; the second run reads nothing."""
    out = run_dir(spark, "telemetry_ingest")
    for _ in range(2):
        ingest_telemetry(spark, stream_path(root, "telemetry"), f"{out}/stg_telemetry", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/stg_telemetry").select(*STAGED_COLUMNS)


def raw_slice_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every fruit-month slice, land the first fruit-month slice again, read the folder back."""
    out = f"{run_dir(spark, 'raw_slices')}/raw_telemetry"
    raw = raw_scan(spark, root, "telemetry")
    land_raw_slices(raw, out)
    month = F.date_format("datetime", "yyyy-MM")
    first = raw.agg(F.min(F.struct("fruit_type", month.alias("m"))).alias("s")).select("s.fruit_type", "s.m")
    again = raw.join(first, "fruit_type").where(month == F.col("m")).drop("m")
    land_raw_slices(again, out)
    return read_table(spark, out).select(*TELEMETRY.fieldNames(), "month")


def weather_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    """Start the weather table from landed weather and upsert the responses as a stream (run twice)."""
    out = run_dir(spark, "weather_stream")
    table = f"{out}/weather"
    create_weather_table(load(spark, root, "satellite"), table)
    for _ in range(2):
        run_weather_stream(spark, stream_path(root, "weather_payloads"), table, f"{out}/_checkpoint")
    return read_weather_table(spark, table).select("plant_id", "datetime", *WEATHER_MEASURES, "source")


def monthly_backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the season: weather grid, missing telemetry slices and every month's ledger; list the pending slices."""
    tables = {t: raw_scan(spark, root, t) for t in ("telemetry", "weather_payloads", "ledger_state")}
    tables |= {t: load(spark, root, t) for t in ("satellite", "products")} | {"movements": season_movements(spark, root)}
    return run_backfill(tables, run_dir(spark, "monthly_backfill"), *BACKFILL_RANGE)


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What a monthly load takes its month from."""
    tables = {t: raw_scan(spark, root, t) for t in ("telemetry", "weather_payloads", "ledger_state")}
    return tables | {"satellite": load(spark, root, "satellite"), "movements": season_movements(spark, root)}


def monthly_load_run(spark: SparkSession, root: str, month: str = LOAD_MONTH) -> DataFrame:
    """Load one month of every table after the history before it, refresh both marts and report what each plant loaded."""
    tables, out = load_sources(spark, root), run_dir(spark, "monthly_load")
    load_month(tables | {t: load(spark, root, t) for t in ("lot_events", "batches")}, out, month)
    return load_report(spark, out, [month]).drop("month")


def season_load_run(spark: SparkSession, root: str) -> DataFrame:
    """Load January to March one after the other into tables that start empty, and report what every month holds."""
    tables, out = load_sources(spark, root), run_dir(spark, "season_load")
    for month in SEASON:
        load_month(tables, out, month)
    return load_report(spark, out, SEASON)
