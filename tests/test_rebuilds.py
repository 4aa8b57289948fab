"""Rebuilds and refreshes replace what was there; unrounded masses keep the ledger whole."""

import random

import pytest
from pyspark.sql import functions as F

from reefer.operators import ledger
from reefer.plans.energy import build_energy_overview, read_mart, refresh_month
from reefer.plans.quality import build_batch_quality, land_staged_events
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.sinks import read_table


def rows(df):
    """The rows in order, with floats to nine digits: sums differ in the last ones."""
    return sorted(str([f"{v:.9g}" if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.slow
def test_a_rebuild_replaces_the_previous_build(spark, small):
    raw, batches, events = (raw_scan(spark, small, t) for t in ("telemetry", "batches", "lot_events"))
    fewer = {"telemetry": raw.where("datetime < '2024-12-01'"), "batches": batches.where("batch_id % 5 = 0"), "lot_events": events.where("batch_id % 5 = 0")}
    again, fresh = run_dir(spark, "again"), run_dir(spark, "fresh")
    build_energy_overview(spark, raw, again)
    build_energy_overview(spark, fewer["telemetry"], again)
    one = build_energy_overview(spark, fewer["telemetry"], fresh)
    assert rows(read_table(spark, f"{again}/mart_energy_overview")) == rows(read_table(spark, one.mart))
    for source in (batches, fewer["batches"]):
        mart = build_batch_quality(spark, source, again)
    assert rows(read_table(spark, mart)) == rows(read_table(spark, build_batch_quality(spark, fewer["batches"], fresh)))
    for source in (events, fewer["lot_events"]):
        land_staged_events(source, f"{again}/events")
    assert read_table(spark, f"{again}/events").count() == fewer["lot_events"].distinct().count()
    assert read_mart(spark, build_energy_overview(spark, raw.limit(0), again)).count() == 0
    assert read_mart(spark, build_energy_overview(spark, raw.withColumn("cooling_call", F.lit(0).cast("tinyint")), again)).count() == 0


@pytest.mark.slow
def test_a_refresh_changes_its_month_only(spark, small):
    raw, root, month = raw_scan(spark, small, "telemetry"), run_dir(spark, "refresh"), "2025-01-01"
    tables = build_energy_overview(spark, raw, root)
    inside = "date >= '2025-01-01' and date < '2025-02-01'"
    before, other = rows(read_mart(spark, tables).where(inside)), rows(read_mart(spark, tables).where(f"not ({inside})"))
    changed = raw.withColumn("W_compressor_kw", F.col("W_compressor_kw") * 2)
    refresh_month(spark, changed, root, month)
    after = rows(read_mart(spark, tables).where(inside))
    assert len(after) == len(before) > 0 and after != before
    refresh_month(spark, raw.where("datetime < '2025-01-01'"), root, month)
    assert read_mart(spark, tables).where(inside).count() == 0
    assert rows(read_mart(spark, tables).where(f"not ({inside})")) == other


def test_only_needed_columns_are_read(spark, small):
    plan = load(spark, small, "telemetry").select("plant_id", "T_pulp")._jdf.queryExecution().optimizedPlan().toString()
    assert "T_pulp" in plan and "CO2_ppm" not in plan.split("Relation")[0]


def test_unrounded_masses_are_dispatched_or_stay_open(spark):
    rng = random.Random(3)
    moves = []
    for i in range(60):
        mass = rng.choice([100 / 3, 1e5 / 7, rng.random() * 90])
        moves.append((i, "p", "f", f"2025-03-02 {i // 60 + 6:02d}:{i % 60:02d}:00", mass if i % 2 == 0 else -mass))
    df = spark.createDataFrame(moves, "movement_id long, plant_id string, fruit_type string, t string, delta_kg double").select(
        "movement_id", "plant_id", "fruit_type", F.col("t").cast("timestamp_ntz").alias("ts"), "delta_kg")
    queue, expected = [], {}
    for i, _, _, _, d in moves:
        if d > 0:
            queue.append([i, d])
        need = -d
        while queue and need > 1e-9:
            take = min(need, queue[0][1])
            expected[i, queue[0][0]] = take
            queue[0][1] -= take
            need -= take
            if queue[0][1] <= 1e-9:
                queue.pop(0)
    found = {(r["shipment_id"], r["lot_id"]): r["mass_kg"] for r in ledger.fifo_dispatch(df).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-8 for k in expected)
