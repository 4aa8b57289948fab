"""Lot jobs over landed closed-lot rows and the lot event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefer.operators import dashboard, lots, staging
from reefer.plans.quality import build_batch_quality, land_staged_events
from reefer.session import run_dir
from reefer.sources.raw import raw_scan
from reefer.sources.schemas import LOT_EVENTS
from reefer.sources.sinks import read_table

MART_COLUMNS = ["plant_id", "fruit_type", "quality_grade", "month", "batch_count", "total_mass_kg",
                "avg_weight_loss_pct", "avg_residence_hours", "avg_tunnel_exit_temp_c"]


def staged_batches(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_batches(raw_scan(spark, root, "batches"))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return lots.batch_summary(staged_batches(spark, root))


def quality_mart(spark: SparkSession, root: str) -> DataFrame:
    return lots.batch_quality(batch_summary(spark, root))


def batch_quality_build(spark: SparkSession, root: str) -> DataFrame:
    """Land staged lots, summaries and the mart; return the mart."""
    path = build_batch_quality(spark, raw_scan(spark, root, "batches"), run_dir(spark, "batch_quality"))
    return read_table(spark, path).select(*MART_COLUMNS)


def monthly_throughput_chart(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return dashboard.monthly_throughput(quality_mart(spark, root), year)


def grade_share_chart(spark: SparkSession, root: str, fruit: str | None = None) -> DataFrame:
    return dashboard.grade_share(quality_mart(spark, root), fruit)


def lot_event_staging(spark: SparkSession, root: str) -> DataFrame:
    """Land the staged event log by event day; return it read back."""
    path = f"{run_dir(spark, 'lot_event_staging')}/stg_events"
    land_staged_events(raw_scan(spark, root, "lot_events"), path)
    return read_table(spark, path).select(*LOT_EVENTS.fieldNames(), "event_date")
