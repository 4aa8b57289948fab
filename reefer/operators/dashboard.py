"""The four dashboard charts, each a small aggregate over a mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_energy(mart: DataFrame) -> DataFrame:
    """Total daily compressor energy by fruit across plants."""
    return mart.groupBy("fruit_type", "date").agg(F.sum("daily_compressor_energy_kwh").alias("energy_kwh"))


def daily_cop(mart: DataFrame) -> DataFrame:
    """Unweighted mean of the plants' daily sensible COP by fruit and day."""
    return mart.groupBy("fruit_type", "date").agg(F.avg("daily_avg_sensible_cop").alias("avg_sensible_cop"))


def monthly_throughput(quality_mart: DataFrame, year: int | None = None) -> DataFrame:
    """Kilograms received per month and fruit, optionally for one year."""
    df = quality_mart if year is None else quality_mart.where(F.year("month") == year)
    return df.groupBy("fruit_type", "month").agg(F.sum("total_mass_kg").alias("total_mass_kg"))


def grade_share(quality_mart: DataFrame, fruit: str | None = None) -> DataFrame:
    """Share of lots in each quality grade (lots, not kilograms), optionally for one fruit.

    The share divides by a total over the handful of grade rows, so the
    unpartitioned window only ever sees the aggregated result.
    """
    df = quality_mart if fruit is None else quality_mart.where(F.col("fruit_type") == fruit)
    per_grade = df.groupBy("quality_grade").agg(F.sum("batch_count").alias("batch_count"))
    total = F.sum("batch_count").over(Window.partitionBy())
    return per_grade.withColumn("share", F.col("batch_count") / total)
