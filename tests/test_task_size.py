"""Tasks keep their size as readings grow, and what they find does not change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from reefer.operators import staging
from reefer.plans.backfill import prepare_weather
from reefer.plans.energy import land_staged_telemetry
from reefer.session import run_dir
from reefer.sources import raw
from reefer.sources.schemas import RAW, TELEMETRY
from reefer.sources.sinks import write_table

START = dt.datetime(2025, 1, 1)


@pytest.fixture
def root(spark, monkeypatch):
    """Readings of four rooms over five days, every 200 s, each landed twice; tasks of 300 rows."""
    monkeypatch.setattr(raw, "TASK_ROWS", 300)
    rows = [(f"p{k % 2}", f"r{k}", START + dt.timedelta(seconds=200 * i), float(i)) for k in range(4) for i in range(2160)]
    some = spark.createDataFrame(rows + rows, "plant_id string, room_id string, datetime timestamp_ntz, T_room double")
    out = run_dir(spark, "test-task-size")
    staging.conform_schema(some.withColumn("fruit_type", F.lit("kiwi")), TELEMETRY).write.parquet(f"{out}/telemetry.parquet")
    return out


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_distinct_readings_spread_over_more_tasks_as_they_grow(spark, root):
    readings = raw.load(spark, root, "telemetry")
    assert readings.count() == 4 * 2160
    assert largest_task(readings) <= 6 * 432  # a room's day has 432 readings


def test_staged_readings_are_shuffled_once(spark, root):
    table = land_staged_telemetry(raw.raw_scan(spark, root, "telemetry"), f"{root}/staged")
    assert table.count() == 4 * 2160
    assert len(table.inputFiles()) <= 5 * 4 * 2  # a day is written by few tasks
    plan = staging.stage_telemetry(raw.raw_scan(spark, root, "telemetry"), by_day=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_backfilled_weather_is_dealt_out_by_time_before_it_grows(spark, monkeypatch):
    monkeypatch.setattr(raw, "TASK_ROWS", 3000)
    hours = spark.createDataFrame([(f"p{p}", START + dt.timedelta(hours=6 * k), float(k)) for p in range(2) for k in range(360)],
                                  "plant_id string, datetime timestamp_ntz, T2M double")
    payloads = spark.createDataFrame([], RAW["weather_payloads"])
    grid = prepare_weather(staging.conform_schema(hours, RAW["satellite"]), payloads)
    assert grid.count() == 2 * (359 * 360 + 1)
    parts = grid.groupBy(F.spark_partition_id().alias("task"), F.month("datetime").alias("month")).count().collect()
    tasks = len({r["task"] for r in parts})
    assert tasks >= 80 and len(parts) <= tasks + 4  # a task holds one month, or the turn of one


@pytest.fixture
def tables(spark, root):
    """The readings of ``root`` beside all other raw tables, which are empty."""
    for name, schema in RAW.items():
        if name != "telemetry":
            spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root
