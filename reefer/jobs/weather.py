"""Weather jobs: staging, payload ingest, revision upsert, calendar fields, soil fill, minute grid, ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefer.operators import staging, weather
from reefer.plans.weather import create_weather_table, land_staged_weather, read_weather_table, upsert_weather
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.schemas import WEATHER_MEASURES
from reefer.sources.sinks import read_table

STAGED_COLUMNS = ["plant_id", "datetime", *[b for _, b in staging.WEATHER_STAGED]]

TODAY = "2025-04-01"


def weather_staging(spark: SparkSession, root: str) -> DataFrame:
    """Land staged weather by day; return it read back."""
    path = f"{run_dir(spark, 'weather_staging')}/stg_satellite"
    land_staged_weather(raw_scan(spark, root, "satellite"), path)
    return read_table(spark, path).select(*STAGED_COLUMNS)


def weather_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    return weather.payload_rows(raw_scan(spark, root, "weather_payloads"))


def weather_revision_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Start the weather table from landed weather, upsert every fetched revision, return the table."""
    table = f"{run_dir(spark, 'weather_revision_upsert')}/weather"
    create_weather_table(load(spark, root, "satellite"), table)
    revisions = weather.latest_revision(weather.payload_rows(raw_scan(spark, root, "weather_payloads")))
    upsert_weather(spark, table, revisions)
    return read_weather_table(spark, table).select("plant_id", "datetime", *WEATHER_MEASURES, "source")


def weather_fetch_plan(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Days with telemetry whose weather is incomplete, as one request per run of days."""
    hours = raw_scan(spark, root, "satellite").select("plant_id", "datetime").unionByName(
        weather.payload_rows(raw_scan(spark, root, "weather_payloads")).select("plant_id", "datetime"))
    return weather.fetch_plan(raw_scan(spark, root, "telemetry"), hours.where("datetime is not null"), today)


def weather_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return weather.calendar_features(load(spark, root, "satellite"))


def soil_temperature_fill(spark: SparkSession, root: str) -> DataFrame:
    return weather.fill_soil_temperature(load(spark, root, "satellite"))


def weather_minute_grid(spark: SparkSession, root: str) -> DataFrame:
    return weather.minute_grid(load(spark, root, "satellite"))


def tick_expansion(spark: SparkSession, root: str) -> DataFrame:
    return weather.expand_ticks(weather.minute_grid(load(spark, root, "satellite")))
