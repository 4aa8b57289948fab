"""Weather tables: staging by day and the hourly weather table kept current by upsert.

The weather table is partitioned by day.  An upsert touches only the days
its revisions fall on: they are merged into a new build of these days,
which takes their place in one step; every other day is left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import staging, weather
from reefer.sources.schemas import WEATHER_MEASURES
from reefer.sources.sinks import read_table, replace_slices, write_partitioned

TABLE_COLUMNS = ["plant_id", "datetime", *WEATHER_MEASURES, "fetched_at", "request_id", "source"]


def land_staged_weather(raw_satellite: DataFrame, path: str) -> None:
    staged = staging.stage_weather(raw_satellite).withColumn("day", F.to_date("datetime"))
    write_partitioned(staged, path, ["day"], ["plant_id", "datetime"])


def create_weather_table(satellite: DataFrame, path: str) -> None:
    """Start the upsert table from cleaned landed weather."""
    base = weather.as_weather_table(satellite).withColumn("day", F.to_date("datetime"))
    write_partitioned(base, path, ["day"], ["plant_id", "datetime"])


def upsert_weather(spark: SparkSession, path: str, revisions: DataFrame) -> None:
    """Merge ``revisions`` (latest per plant and hour) into the table at ``path`` in place."""
    rev = revisions.withColumn("day", F.to_date("datetime"))
    days = rev.select("day").distinct()
    current = read_table(spark, path).join(days, "day", "left_semi")
    merged = weather.merge_revisions(current.drop("day"), rev.drop("day")).withColumn("day", F.to_date("datetime"))
    replace_slices(merged, path, ["day"], ["plant_id", "datetime"])


def read_weather_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*TABLE_COLUMNS)
