"""Weather responses ingested as they land and upserted into the hourly weather table.

Each micro-batch parses its responses, keeps the latest fetch per plant
and hour, and merges it into the day-partitioned table.  The merge keeps a
row that already holds a later fetch, so replaying a batch after a restart
or receiving responses out of order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reefer.operators import weather
from reefer.plans.weather import upsert_weather
from reefer.sources.schemas import WEATHER_PAYLOADS


def run_weather_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                       glob: str | None = None, max_files: int | None = None) -> None:
    r = spark.readStream.schema(WEATHER_PAYLOADS)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    payloads = r.parquet(folder)

    def merge_batch(batch, _epoch_id):
        revisions = weather.latest_revision(weather.payload_rows(batch))
        upsert_weather(batch.sparkSession, table, revisions)

    q = (payloads.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
