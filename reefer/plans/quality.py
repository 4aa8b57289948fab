"""Build the monthly lot quality mart from raw closed-lot rows.

staged lots (by arrival day, clustered by fruit and grade) -> lot summary -> quality mart
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.functions.columns import month_start
from reefer.operators import lots, staging
from reefer.sources.schemas import BATCHES
from reefer.sources.sinks import read_table, replace_slices, write_partitioned, write_table


def build_batch_quality(spark: SparkSession, raw_batches: DataFrame, root: str) -> str:
    """Land staged lots, lot summaries and the quality mart below ``root``; returns the mart path."""
    staged_path, summary_path, mart_path = f"{root}/stg_batches", f"{root}/int_batch_summary", f"{root}/mart_batch_quality"
    staged = staging.stage_batches(raw_batches).withColumn("arrival_day", F.to_date("arrival_ts"))
    staged = write_partitioned(staged, staged_path, ["arrival_day"], ["fruit_type", "quality_grade"])
    summary = write_table(lots.batch_summary(staged.drop("arrival_day")), summary_path)
    write_table(lots.batch_quality(summary), mart_path)
    return mart_path


LOT = ["plant_id", "fruit_type", "batch_id"]
FACTS = [c for c in BATCHES.fieldNames() if c not in LOT]


def _closing_month(lots: DataFrame) -> DataFrame:
    return lots.withColumn("month", month_start(F.coalesce("final_dispatch_ts", "arrival_ts")))


def _refresh_quality(spark: SparkSession, root: str, month: str | None = None) -> None:
    """Sum up the closed lots of every month, or of one, and rebuild the quality mart from all months' sums."""
    table, path = read_table(spark, f"{root}/closed_lots"), f"{root}/quality_sums"
    whole = F.lit(True) if month is None else F.col("closed_month") == F.lit(month).cast("date")
    closed = table.withColumnRenamed("month", "closed_month").where(whole)
    summary = lots.batch_summary(closed.select(*LOT, *FACTS, "closed_month"), "closed_month")
    sums = replace_slices(lots.quality_sums(summary, "closed_month"), path, ["closed_month"], lots.KEY, whole)
    write_table(lots.quality_from_sums(sums), f"{root}/mart_batch_quality")


def fill_closed_lots(landed_lots: DataFrame, filled: DataFrame, root: str) -> DataFrame:
    """Complete the closed-lot table by ``filled`` lots and rebuild the quality mart from all of it.

    A landed lot stays unless it lacks its final dispatch and a filled one
    replaces it.  The table is partitioned by the month of the final
    dispatch, or of the arrival where there is none; ``source`` tells where
    each lot is from.
    """
    row = lambda df, source: df.select(*LOT, F.struct(*FACTS, F.lit(source).alias("source")).alias(source))
    both = row(landed_lots, "landed").join(row(filled, "filled"), LOT, "full_outer")
    keep = F.when(F.col("landed.final_dispatch_ts").isNotNull() | F.col("filled").isNull(), F.col("landed")).otherwise(F.col("filled"))
    complete = _closing_month(both.select(*LOT, keep.alias("lot")).select(*LOT, "lot.*"))
    table = write_partitioned(complete, f"{root}/closed_lots", ["month"], ["fruit_type", "quality_grade"])
    _refresh_quality(table.sparkSession, root)
    return table.select(*LOT, *FACTS, "month", "source")


def add_closed_lots(closed: DataFrame, root: str, month: str) -> DataFrame:
    """Add the lots ``closed`` in a month to the landed closed-lot table and bring the quality mart up to date.

    An earlier load of the month is replaced.  Only the months since the
    oldest of these lots arrived are looked at, for landed rows of the same
    lots; other months stay as they are.  Returns the whole table.
    """
    spark, path, this = closed.sparkSession, f"{root}/closed_lots", F.lit(month).cast("date")
    since = closed.agg(month_start(F.min("arrival_ts")).alias("first")).first()["first"]
    table = read_table(spark, path)
    recent = table.where(F.col("month") >= F.least(this, F.lit(since).cast("date")))
    others = recent.where((F.col("month") != this) | (F.col("source") == "landed"))
    new = closed.join(others.where("final_dispatch_ts is not null").select(*LOT), LOT, "left_anti")
    # Lots that were landed while open, under the month of their arrival.
    open_ = others.where("final_dispatch_ts is null").join(new.select(*LOT), LOT, "left_semi").select("month", *LOT)
    months = [this] + [F.lit(r["month"]) for r in open_.select("month").distinct().collect()]
    kept = others.where(F.col("month").isin(*months)).join(open_.select(*LOT), LOT, "left_anti")
    slices = kept.unionByName(_closing_month(new.withColumn("source", F.lit("filled"))).select(table.columns))
    table = replace_slices(slices, path, ["month"], ["fruit_type", "quality_grade"], F.col("month").isin(*months))
    _refresh_quality(spark, root, month)
    return table


def land_staged_events(raw_events: DataFrame, path: str) -> None:
    """Stage the lot event log partitioned by event day, clustered by fruit and grade."""
    write_partitioned(staging.stage_events(raw_events), path, ["event_date"], ["fruit_type", "quality_grade", "timestamp"])
