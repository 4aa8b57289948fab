"""Respiration jobs: the long matrix, the Q10 fit and respiration at pulp temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import curves
from reefer.operators.dims import fruit_dim
from reefer.sources.raw import load


def respiration_long(spark: SparkSession, root: str, fruit: str | None = None) -> DataFrame:
    """Long respiration matrix; a named fruit must exist in the table."""
    wide = load(spark, root, "respiration")
    if fruit is not None:
        wide = wide.where(F.col("fruit") == fruit)
        if wide.isEmpty():
            raise ValueError(f"unknown fruit {fruit!r}")
    return curves.respiration_long(wide)


def respiration_q10_fit(spark: SparkSession, root: str) -> DataFrame:
    return curves.q10_fit(curves.respiration_long(load(spark, root, "respiration")))


def respiration_at_pulp(spark: SparkSession, root: str) -> DataFrame:
    """Respiration rate at each distinct reading's pulp temperature."""
    readings = load(spark, root, "telemetry").select("plant_id", "room_id", "datetime", "fruit_type", "T_pulp")
    cv = curves.curves(curves.respiration_long(load(spark, root, "respiration")))
    joined = readings.join(fruit_dim(cv.withColumnRenamed("fruit", "fruit_type")), "fruit_type", "left")
    return curves.with_rate(joined, "T_pulp", "respiration_mg_kg_h").select(
        "plant_id", "room_id", "datetime", "fruit_type", F.col("T_pulp").alias("t_pulp"), "respiration_mg_kg_h")
