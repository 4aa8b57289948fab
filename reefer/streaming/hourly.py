"""The hourly telemetry aggregate kept current as readings land.

Readings are deduplicated within the watermark (a repeat arriving while
its hour is open is dropped; one arriving after is late and ignored) and
aggregated into tumbling one-hour windows.  Append mode emits each hour
once, when the watermark (latest reading time minus the lateness bound)
passes its end, so the output table is append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.functions.columns import micros
from reefer.sources.raw import nan_to_null
from reefer.streaming.ingest import telemetry_files

EPOCH = "1970-01-01 00:00:00"


def event_time(ts) -> F.Column:
    """A zoned timestamp holding the wall-clock reading as UTC, for watermarks (exact in any session zone)."""
    return F.timestamp_micros(micros(ts))


def wall_clock(ts) -> F.Column:
    """Back from ``event_time`` to the wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH).cast("timestamp_ntz"))


def hourly_aggregate(readings: DataFrame, lateness: str = "72 hours", cadence_s: int = 10) -> DataFrame:
    r = nan_to_null(readings).withColumn("event_ts", event_time("datetime"))
    r = r.withWatermark("event_ts", lateness).dropDuplicates(["plant_id", "room_id", "event_ts"])
    per_hour = 3600.0 / cadence_s
    agg = r.groupBy(F.window("event_ts", "1 hour").alias("w"), "plant_id", "fruit_type").agg(
        F.avg("T_room").alias("avg_t_room"), F.avg("T_pulp").alias("avg_t_pulp"), F.avg("RH_room").alias("avg_rh_room"),
        F.avg("CO2_ppm").alias("avg_co2_ppm"), F.avg("O2_pct").alias("avg_o2_pct"),
        F.sum(F.col("W_compressor_kw") / per_hour).alias("compressor_energy_kwh"),
        F.avg(F.col("cooling_call").cast("bigint")).alias("one_hour_duty_cycle_cooling"),
        F.avg(F.col("humidifier_call").cast("bigint")).alias("one_hour_duty_cycle_humidifier"),
    )
    return agg.select("plant_id", "fruit_type", wall_clock(F.col("w.start")).alias("hour_start"), "avg_t_room", "avg_t_pulp",
                      "avg_rh_room", "avg_co2_ppm", "avg_o2_pct", "compressor_energy_kwh",
                      "one_hour_duty_cycle_cooling", "one_hour_duty_cycle_humidifier")


def run_hourly_stream(spark: SparkSession, folder: str, table: str, checkpoint: str, lateness: str = "72 hours",
                      glob: str | None = None, max_files: int | None = None) -> None:
    """Process every landed file, at most ``max_files`` per micro-batch, and stop; rerun to resume."""
    out = hourly_aggregate(telemetry_files(spark, folder, glob, max_files), lateness)
    q = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(table))
    q.awaitTermination()
