"""Incremental staging of landed telemetry files.

A file source remembers the files it has read in its checkpoint and the
Parquet sink commits each micro-batch to its own log before the source's
progress is committed, so a stopped job resumes without loss or repeat
and a file seen before is never read again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reefer.operators.staging import telemetry_columns
from reefer.sources.raw import nan_to_null
from reefer.sources.schemas import TELEMETRY


def telemetry_files(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None):
    """Telemetry files under ``folder`` as a stream, under the declared schema."""
    r = spark.readStream.schema(TELEMETRY)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def ingest_telemetry(spark: SparkSession, folder: str, table: str, checkpoint: str, glob: str | None = None,
                     max_files: int | None = None) -> None:
    """Stage every file landed so far into ``table`` (partitioned by day) and stop."""
    staged = telemetry_columns(nan_to_null(telemetry_files(spark, folder, glob, max_files)))
    q = (
        staged.withColumn("day", F.to_date("datetime"))
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .trigger(availableNow=True)
        .start(table)
    )
    q.awaitTermination()
