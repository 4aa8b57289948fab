"""Energy jobs: staged readings, hourly and daily models, the energy mart and its charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import dashboard, energy, staging
from reefer.plans.energy import build_energy_overview, read_mart, refresh_month
from reefer.session import run_dir
from reefer.sources.raw import raw_scan

REFRESH_MONTH = "2025-03-01"


def staged_readings(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_telemetry(raw_scan(spark, root, "telemetry"))


def energy_mart(spark: SparkSession, root: str) -> DataFrame:
    """The energy mart as one plan, without landing the models in between."""
    combined = energy.hourly_with_evaporator(staged_readings(spark, root))
    hourly, evap = energy.split_hourly(combined)
    return energy.energy_overview(energy.energy_daily(hourly), evap)


def energy_overview_build(spark: SparkSession, root: str) -> DataFrame:
    """Land staged telemetry, hourly, evaporator, daily and mart tables; return the mart."""
    tables = build_energy_overview(spark, raw_scan(spark, root, "telemetry"), run_dir(spark, "energy_overview"))
    return read_mart(spark, tables)


def month_refresh(spark: SparkSession, root: str, month: str = REFRESH_MONTH) -> DataFrame:
    """Build the mart, then refresh one month in place; return that month's mart rows."""
    raw = raw_scan(spark, root, "telemetry")
    out = run_dir(spark, "month_refresh")
    build_energy_overview(spark, raw, out)
    tables = refresh_month(spark, raw, out, month)
    mart = read_mart(spark, tables)
    start = F.lit(month).cast("date")
    return mart.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, 1)))


def staged_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return staged_readings(spark, root)


def telemetry_hourly(spark: SparkSession, root: str) -> DataFrame:
    return energy.telemetry_hourly(staged_readings(spark, root))


def evaporator_hourly(spark: SparkSession, root: str) -> DataFrame:
    return energy.evaporator_hourly(staged_readings(spark, root))


def energy_daily(spark: SparkSession, root: str) -> DataFrame:
    return energy.energy_daily(energy.telemetry_hourly(staged_readings(spark, root)))


def energy_mart_excluded_hours(spark: SparkSession, root: str) -> DataFrame:
    return energy.excluded_hours(energy.evaporator_hourly(staged_readings(spark, root)))


def daily_energy_chart(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_energy(energy_mart(spark, root))


def daily_cop_chart(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_cop(energy_mart(spark, root))


def room_hourly_climate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly climate, energy and duty cycles per room (rooms not pooled)."""
    return energy.room_hourly(staged_readings(spark, root))
