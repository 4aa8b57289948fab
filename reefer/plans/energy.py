"""Build the daily energy mart from raw telemetry, landing every model on the way.

staged telemetry (by day, clustered by plant and fruit)
  -> hourly telemetry + evaporator hours (one scan, one aggregate)
  -> daily energy -> energy mart
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import energy, staging
from reefer.sources.sinks import read_table, replace_slices, write_partitioned

STAGED_CLUSTER = ["plant_id", "fruit_type", "room_id", "datetime"]


@dataclass(frozen=True)
class EnergyTables:
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/stg_telemetry"

    @property
    def hourly(self) -> str:
        return f"{self.root}/int_telemetry_hourly"

    @property
    def evaporator(self) -> str:
        return f"{self.root}/int_evaporator_hourly"

    @property
    def daily(self) -> str:
        return f"{self.root}/int_energy_daily"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart_energy_overview"


def land_staged_telemetry(raw: DataFrame, path: str, within: Column | None = None) -> DataFrame:
    """Stage raw telemetry into a table partitioned by day, clustered by plant and fruit.

    With ``within``, a condition on ``day``, only the days it covers are replaced.
    """
    staged = staging.stage_telemetry(raw, by_day=True).withColumn("day", F.to_date("datetime"))
    if within is None:
        return write_partitioned(staged, path, ["day"], STAGED_CLUSTER, dealt=True)
    return replace_slices(staged, path, ["day"], STAGED_CLUSTER, within, dealt=True)


def _mart_from_staged(staged: DataFrame, tables: EnergyTables, month: str | None = None) -> None:
    """Land the models that follow from ``staged``; with ``month`` only that month's slice of each."""
    whole = F.lit(True) if month is None else F.col("month") == F.lit(month).cast("date")

    def land(df: DataFrame, day: str, path: str, cluster_by: list[str] | None = None) -> DataFrame:
        df = df.withColumn("month", F.trunc(F.to_date(day), "month"))
        table = write_partitioned(df, path, ["month"], cluster_by) if month is None else replace_slices(
            df, path, ["month"], cluster_by, whole)
        return table.where(whole).drop("month")

    combined = energy.hourly_with_evaporator(staged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hourly, evap = energy.split_hourly(combined)
        hourly, evap = land(hourly, "hour_start", tables.hourly), land(evap, "hour_start", tables.evaporator)
    finally:
        combined.unpersist()
    daily = land(energy.energy_daily(hourly), "date", tables.daily)
    land(energy.energy_overview(daily, evap), "date", tables.mart, ["plant_id", "fruit_type", "date"])


def build_energy_overview(spark: SparkSession, raw_telemetry: DataFrame, root: str) -> EnergyTables:
    """Full rebuild of every energy model below ``root``; returns the table locations."""
    tables = EnergyTables(root)
    _mart_from_staged(land_staged_telemetry(raw_telemetry, tables.staged).drop("day"), tables)
    return tables


def refresh_month(spark: SparkSession, raw_telemetry: DataFrame, root: str, month: str) -> EnergyTables:
    """Rebuild one month: restage its days, recompute its models and replace only its mart slice.

    ``month`` is the first day of the month (``YYYY-MM-DD``).  Readings are
    taken from raw telemetry with a datetime inside the month, so the
    month's hours, days and mart rows depend on nothing outside it.  Days
    and months that no longer have readings become empty.
    """
    tables = EnergyTables(root)
    start = F.lit(month).cast("date")
    in_month = (F.col("datetime") >= F.to_timestamp_ntz(start)) & (
        F.col("datetime") < F.to_timestamp_ntz(F.add_months(start, 1)))
    days = (F.col("day") >= start) & (F.col("day") < F.add_months(start, 1))
    staged = land_staged_telemetry(raw_telemetry.where(in_month), tables.staged, days)
    _mart_from_staged(staged.where(days).drop("day"), tables, month)
    return tables


def read_mart(spark: SparkSession, tables: EnergyTables) -> DataFrame:
    return read_table(spark, tables.mart).drop("month")

