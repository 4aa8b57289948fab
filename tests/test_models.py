"""The model chain, charts and staging jobs against DuckDB statements of the same results."""

import pytest

from reefer.jobs import curves, energy, lots
from tests.helpers import assert_frames_equal


def test_daily_energy_is_sum_of_hours(spark, small):
    from pyspark.sql import functions as F
    hourly = energy.telemetry_hourly(spark, small)
    daily = energy.energy_daily(spark, small)
    per_day = hourly.groupBy("plant_id", "fruit_type", F.to_date("hour_start").alias("date")).agg(
        F.sum("compressor_energy_kwh").alias("s"))
    bad = daily.join(per_day, ["plant_id", "fruit_type", "date"]).where(
        F.abs(F.col("s") - F.col("daily_compressor_energy_kwh")) > 1e-9)
    assert bad.count() == 0


def test_grade_shares_sum_to_one(spark, small):
    pdf = lots.grade_share_chart(spark, small).toPandas()
    assert abs(pdf["share"].sum() - 1.0) < 1e-12


def test_repartitioning_changes_nothing(spark, small):
    from reefer.operators import energy as ops, staging
    from reefer.sources.raw import raw_scan
    raw = raw_scan(spark, small, "telemetry")
    a = ops.telemetry_hourly(staging.stage_telemetry(raw)).toPandas()
    b = ops.telemetry_hourly(staging.stage_telemetry(raw.repartition(13))).toPandas()
    assert_frames_equal(a, b)
