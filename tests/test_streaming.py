"""Incremental and streaming jobs: restarts lose and repeat nothing, streams equal batch."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from reefer.jobs import streams
from reefer.operators import energy, staging
from reefer.plans.backfill import land_raw_slices
from reefer.plans.ledger import carried_state, month_ledger
from reefer.plans.weather import create_weather_table, read_weather_table, upsert_weather
from reefer.operators import weather
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.schemas import LEDGER_STATE, LOT_EVENTS, MOVEMENTS, TELEMETRY, WEATHER_PAYLOADS
from reefer.streaming.hourly import run_hourly_stream
from reefer.streaming.ingest import ingest_telemetry
from reefer.streaming.ledger import opening_movements, run_ledger_stream
from reefer.sources.sinks import read_table
from reefer.streaming.weather import run_weather_stream
from tests.helpers import assert_frames_equal


def _parts(df, n):
    d = df.withColumn("_k", F.abs(F.hash(*df.columns)) % n)
    return [d.where(F.col("_k") == i).drop("_k") for i in range(n)]


def _parts_in_row_order(df, n):
    """Contiguous runs of the row order: the order the rows landed in."""
    d = df.withColumn("_row", F.monotonically_increasing_id())
    cuts = [None, *d.approxQuantile("_row", [i / n for i in range(1, n)], 0.0), None]
    out = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_row") > lo)
        if hi is not None:
            cond = cond & (F.col("_row") <= hi)
        out.append(d.where(cond).drop("_row"))
    return out


@pytest.mark.parametrize("job, table", [(streams.telemetry_incremental_ingest, "telemetry"), (streams.weather_payload_stream, "weather_payloads")])
def test_streams_read_a_table_of_several_files(spark, small, job, table):
    root = run_dir(spark, "test-folders")
    for name in {"telemetry", "weather_payloads", "satellite", "facilities"}:
        raw_scan(spark, small, name).repartition(3 if name == table else 1).write.parquet(f"{root}/{name}.parquet")
    assert_frames_equal(job(spark, root).toPandas(), job(spark, small).toPandas())


def test_incremental_ingest_resumes_without_loss_or_repeat(spark, small):
    out = run_dir(spark, "test-ingest")
    raw = raw_scan(spark, small, "telemetry")
    parts = _parts(raw, 3)
    parts[0].write.mode("append").parquet(f"{out}/landing")
    ingest_telemetry(spark, f"{out}/landing", f"{out}/stg", f"{out}/ckpt")
    parts[1].write.mode("append").parquet(f"{out}/landing")
    parts[2].write.mode("append").parquet(f"{out}/landing")
    ingest_telemetry(spark, f"{out}/landing", f"{out}/stg", f"{out}/ckpt")
    ingest_telemetry(spark, f"{out}/landing", f"{out}/stg", f"{out}/ckpt")
    got = spark.read.parquet(f"{out}/stg").drop("day").toPandas()
    exp = staging.telemetry_columns(load(spark, small, "telemetry", distinct=False)).toPandas()
    assert_frames_equal(got, exp)


def test_hourly_stream_equals_batch_across_restarts(spark, small):
    out = run_dir(spark, "test-hourly")
    raw = raw_scan(spark, small, "telemetry")
    for p in _parts_in_row_order(raw, 3):
        p.coalesce(1).write.mode("append").parquet(f"{out}/landing")
        run_hourly_stream(spark, f"{out}/landing", f"{out}/hourly", f"{out}/ckpt")
    # An all-NULL row far in the future, made up for the test, closes the last hours.
    end = spark.createDataFrame([tuple(None for _ in TELEMETRY.fields)], TELEMETRY).withColumn(
        "datetime", F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"))
    end.write.mode("append").parquet(f"{out}/landing")
    run_hourly_stream(spark, f"{out}/landing", f"{out}/hourly", f"{out}/ckpt")
    got = spark.read.parquet(f"{out}/hourly").where(F.col("plant_id").isNotNull()).toPandas()
    exp = energy.telemetry_hourly(staging.stage_telemetry(raw)).toPandas()
    assert_frames_equal(got, exp, key=["plant_id", "fruit_type", "hour_start"])


def test_ledger_stream_clears_carried_lots_of_a_key_without_movements(spark):
    out = run_dir(spark, "test-ledger-stream")
    lot = {"batch_id": 4, "arrival_ts": "2025-02-27T08:00:00", "mass_kg_initial": 90.0, "mass_kg_remaining": 70.0,
           "tunnel_exit_temp_c": 1.0, "quality_grade": "A", "first_dispatch_ts": "NaT", "final_dispatch_ts": "NaT"}
    saved = json.dumps({"next_start": "2025-03-01T00:00:00", "next_batch_id": 5, "active_batches": [lot]})
    state = spark.createDataFrame([(p, "kiwi", dt.datetime(2025, 3, 1), saved) for p in ("busy", "idle")], LEDGER_STATE)
    moves = spark.createDataFrame([(1, "busy", "kiwi", dt.datetime(2025, 3, 1, 9), -30.0, None, None),
                                   (2, "busy", "kiwi", dt.datetime(2025, 3, 31, 9), 20.0, 1.0, "B"),
                                   (3, "end", "kiwi", dt.datetime(2100, 1, 1), 1.0, 1.0, "B")], MOVEMENTS)
    no_events = spark.createDataFrame([], LOT_EVENTS)
    month = ("2025-03-01", "2025-03-31")
    carried = carried_state(state, no_events, month[0])
    opening_movements(carried, month[0]).write.parquet(f"{out}/landing")
    for part in (moves.where("movement_id < 3"), moves.where("movement_id = 3")):
        part.write.mode("append").parquet(f"{out}/landing")
        run_ledger_stream(spark.readStream.schema(MOVEMENTS).parquet(f"{out}/landing"), carried, *month, f"{out}/events", f"{out}/ckpt")
    got = spark.read.schema(LOT_EVENTS).parquet(f"{out}/events").toPandas()
    expect = month_ledger(state, no_events, moves, *month, "2025-04-01").events.select(*LOT_EVENTS.fieldNames()).toPandas()
    assert "idle" in set(got["plant_id"])
    assert_frames_equal(got, expect, key=["plant_id", "timestamp", "event_type"])


def test_weather_stream_equals_batch_upsert_in_any_order(spark, small):
    out = run_dir(spark, "test-wstream")
    payloads = spark.read.schema(WEATHER_PAYLOADS).parquet(f"{small}/weather_payloads.parquet")
    create_weather_table(load(spark, small, "satellite"), f"{out}/batch")
    upsert_weather(spark, f"{out}/batch", weather.latest_revision(weather.payload_rows(payloads)))
    exp = read_weather_table(spark, f"{out}/batch").drop("fetched_at", "request_id").toPandas()
    create_weather_table(load(spark, small, "satellite"), f"{out}/stream")
    # Land the newest fetches first so older ones arrive later and must not overwrite them.
    ordered = payloads.orderBy(F.desc("fetched_at"))
    for i, p in enumerate(_parts(ordered, 3)):
        p.write.mode("append").parquet(f"{out}/landing")
        run_weather_stream(spark, f"{out}/landing", f"{out}/stream", f"{out}/ckpt", max_files=1)
    got = read_weather_table(spark, f"{out}/stream").drop("fetched_at", "request_id").toPandas()
    assert_frames_equal(got, exp, key=["plant_id", "datetime"])
    # Applying the same payloads again changes nothing.
    upsert_weather(spark, f"{out}/batch", weather.latest_revision(weather.payload_rows(payloads)))
    again = read_weather_table(spark, f"{out}/batch").drop("fetched_at", "request_id").toPandas()
    assert_frames_equal(again, exp, key=["plant_id", "datetime"])


def test_slice_rerun_replaces_only_its_slice(spark, small):
    out = f"{run_dir(spark, 'test-slices')}/{uuid.uuid4().hex[:6]}"
    raw = raw_scan(spark, small, "telemetry")
    land_raw_slices(raw, out)
    one = raw.where(F.date_format("datetime", "yyyy-MM") == "2024-12")
    land_raw_slices(one, out)
    land_raw_slices(one, out)
    got = read_table(spark, out).drop("month").toPandas()
    exp = raw.toPandas()
    got = got[exp.columns]
    assert_frames_equal(got, exp)


def test_backfill_reports_every_pending_slice(spark, small):
    from reefer.jobs import enrich, streams
    got = streams.monthly_backfill_run(spark, small).toPandas()
    pending = enrich.pending_month_slices(spark, small).toPandas()
    assert_frames_equal(got[["fruit_type", "month_start", "month_end"]], pending)
    assert (got["weather_grid_rows"] >= 0).all() and (got["ledger_events"] >= 0).all()
