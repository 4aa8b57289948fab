"""Lot models: per-lot summaries and the monthly lot quality mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.functions.columns import hour_start, month_start, safe_div
from reefer.operators.dims import fruit_dim

KEY = ["plant_id", "fruit_type"]


def _residence_hours():
    return F.timestamp_diff("MINUTE", F.col("arrival_ts"), F.col("final_dispatch_ts")) / F.lit(60.0)


def batch_summary(lots: DataFrame, *more: str) -> DataFrame:
    """Per lot with a final dispatch: arrival day, residence hours, mass shipped and share shipped.

    ``weight_loss_pct`` is the share of the intake that left by dispatch,
    since the remainder only falls on dispatch; it is NULL for a zero intake.
    ``more`` columns are kept.
    """
    loss = F.col("mass_kg_initial") - F.col("mass_kg_remaining")
    return lots.where(F.col("final_dispatch_ts").isNotNull()).select(
        *KEY, "batch_id", "quality_grade",
        F.to_date("arrival_ts").alias("arrival_date"),
        _residence_hours().alias("residence_hours"),
        "mass_kg_initial",
        loss.alias("weight_loss_kg"),
        (safe_div(loss, "mass_kg_initial") * 100.0).alias("weight_loss_pct"),
        "tunnel_exit_temp_c", *more,
    )


def batch_quality(summary: DataFrame) -> DataFrame:
    """Per plant, fruit, grade and arrival month: lot count, intake mass and unweighted means."""
    return (
        summary.groupBy(*KEY, "quality_grade", month_start("arrival_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum("mass_kg_initial").alias("total_mass_kg"),
            F.avg("weight_loss_pct").alias("avg_weight_loss_pct"),
            F.avg("residence_hours").alias("avg_residence_hours"),
            F.avg("tunnel_exit_temp_c").alias("avg_tunnel_exit_temp_c"),
        )
    )


# What the quality mart averages.
QUALITY_MEANS = {"weight_loss_pct": "avg_weight_loss_pct", "residence_hours": "avg_residence_hours", "tunnel_exit_temp_c": "avg_tunnel_exit_temp_c"}


def quality_sums(summary: DataFrame, *groups: str) -> DataFrame:
    """The quality mart's sums and counts, by further ``groups`` if wanted: sums of parts add up to those of the whole."""
    parts = [a for c in QUALITY_MEANS for a in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    return summary.groupBy(*KEY, "quality_grade", month_start("arrival_date").alias("month"), *groups).agg(
        F.count(F.lit(1)).alias("batch_count"), F.sum("mass_kg_initial").alias("total_mass_kg"), *parts)


def quality_from_sums(sums: DataFrame) -> DataFrame:
    """The quality mart, as ``batch_quality`` gives it for all lots behind the ``sums``."""
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(name) for c, name in QUALITY_MEANS.items()]
    return sums.groupBy(*KEY, "quality_grade", "month").agg(
        F.sum("batch_count").alias("batch_count"), F.sum("total_mass_kg").alias("total_mass_kg"), *means)


# Pulp temperatures outside this range (deg C) are failed probes; pulp is too warm this far above the setpoint.
PULP_RANGE = (-40.0, 60.0)
WARM_MARGIN_C = 2.0


def cold_exposure(lots: DataFrame, telemetry: DataFrame, products: DataFrame) -> DataFrame:
    """Per closed lot: number, mean and maximum of the pulp readings while it was in store, and the share too warm.

    All rooms of the lot's plant and fruit count.  Hours that a lot spent
    wholly in store come from hourly sums; only its first and last hour look
    at single readings, so a reading is not repeated for every lot.
    """
    setpoint = fruit_dim(products.select("fruit_type", "setpoint_c"))
    readings = telemetry.select(*KEY, "datetime", "T_pulp").where(F.col("T_pulp").between(*PULP_RANGE)).join(
        setpoint, "fruit_type", "left").select(
        *KEY, hour_start("datetime").alias("hour"), "datetime", F.col("T_pulp").alias("t"),
        (F.col("T_pulp") > F.col("setpoint_c") + WARM_MARGIN_C).cast("long").alias("warm"))
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("top").alias("top"), F.sum("warm").alias("warm")]
    hourly = readings.groupBy(*KEY, "hour").agg(
        F.count("t").alias("n"), F.sum("t").alias("total"), F.max("t").alias("top"), F.sum("warm").alias("warm"))

    lot = [*KEY, "batch_id"]
    first, last = hour_start("arrival_ts"), hour_start("final_dispatch_ts")
    stays = lots.where("arrival_ts <= final_dispatch_ts").select(*lot, "arrival_ts", "final_dispatch_ts", first.alias("first"), last.alias("last"))
    hour = F.expr("INTERVAL 1 HOUR")
    inner = stays.where(F.col("first") + hour < F.col("last")).select(
        *lot, F.explode(F.sequence(F.col("first") + hour, F.col("last") - hour, hour)).alias("hour"))
    edges = stays.select(*lot, "arrival_ts", "final_dispatch_ts", F.explode(F.array_distinct(F.array("first", "last"))).alias("hour"))
    at_edges = edges.join(readings, [*KEY, "hour"]).where("datetime between arrival_ts and final_dispatch_ts").groupBy(*lot).agg(
        F.count("t").alias("n"), F.sum("t").alias("total"), F.max("t").alias("top"), F.sum("warm").alias("warm"))
    seen = inner.join(hourly, [*KEY, "hour"]).groupBy(*lot).agg(*sums).unionByName(at_edges).groupBy(*lot).agg(*sums)
    return lots.join(seen, lot, "left").select(
        *lot, "quality_grade", "arrival_ts", "final_dispatch_ts", F.coalesce("n", F.lit(0)).alias("n_readings"),
        (F.col("total") / F.col("n")).alias("avg_t_pulp"), F.col("top").alias("max_t_pulp"),
        (F.col("warm") / F.col("n")).alias("warm_share"))
