"""The loop-free ledger against a plain queue, and the hand-worked ledger cases."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reefer.jobs import ledger as jobs
from reefer.operators import ledger, lots
from reefer.sources.schemas import MOVEMENTS
from tests import ledger_queue as queue
from tests.helpers import assert_frames_equal


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_fifo_and_clearance_equal_a_queue(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    disp, clear = queue.fifo(root)
    assert_frames_equal(jobs.fifo_dispatch(spark, root).toPandas(), disp, key=["shipment_id", "lot_id"])
    assert_frames_equal(jobs.end_of_day_clear(spark, root).toPandas(), clear, key=["lot_id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_close_equals_a_queue(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    expect = queue.month_close(root)
    got = jobs.ledger_month_close(spark, root).toPandas()
    assert_frames_equal(got, expect, key=["plant_id", "fruit_type", "batch_id", "event_type", "timestamp", "mass_kg"])


def _moves(spark, rows):
    t0 = dt.datetime(2025, 3, 3)
    data = [(i + 1, "P", "kiwi", t0 + dt.timedelta(minutes=m), d, t, g) for i, (m, d, t, g) in enumerate(rows)]
    return spark.createDataFrame(data, MOVEMENTS)


def test_hand_case_dispatch_and_clearance(spark):
    # +100 at 08:00, +50 at 09:00, -120 at 12:00, then a later day so the first day is cleared.
    mv = _moves(spark, [(480, 100.0, 1.0, "A"), (540, 50.0, 1.0, "B"), (720, -120.0, None, None), (2000, 5.0, 1.0, "A")])
    d = ledger.fifo_dispatch(mv).orderBy("lot_id").toPandas()
    assert d["lot_id"].tolist() == [1, 2] and d["mass_kg"].tolist() == [100.0, 20.0]
    c = ledger.end_of_day_clear(mv).toPandas()
    assert c["lot_id"].tolist() == [2] and c["mass_kg"].tolist() == [30.0]
    assert c["ts"].iloc[0] == pd.Timestamp("2025-03-03 23:59:00")


def test_unmet_demand_is_dropped(spark):
    mv = _moves(spark, [(0, 10.0, 1.0, "A"), (1, -25.0, None, None), (2, 40.0, 1.0, "A"), (3, -5.0, None, None)])
    d = ledger.fifo_dispatch(mv).orderBy("shipment_id").toPandas()
    assert d[["lot_id", "mass_kg"]].values.tolist() == [[1, 10.0], [3, 5.0]]


def test_stock_balance_limits(spark):
    mv = _moves(spark, [(0, 80.0, 1.0, "A"), (1, 50.0, 1.0, "A"), (2, -3.0, None, None), (3, -200.0, None, None)])
    fac = spark.createDataFrame([("P", 100.0, 5.0)], "plant_id string, capacity_kg double, min_shipment_kg double")
    out = ledger.stock_balance(mv, fac).orderBy("movement_id").toPandas()
    assert out["stock_after_kg"].tolist() == [80.0, 100.0, 100.0, 0.0]


def test_intake_temperature_blend(spark):
    mv = _moves(spark, [(0, 100.0, 0.0, "A"), (1, -50.0, None, None), (2, 50.0, 4.0, "A")])
    prod = spark.createDataFrame([("kiwi", 1.0)], "fruit_type string, tunnel_exit_temp_c double")
    out = ledger.intake_temperature_blend(mv, prod).orderBy("movement_id").toPandas()
    assert out["stock_temp_c"].tolist() == [0.0, 0.0, 2.0]


def test_lifecycle_and_summary_hand_case(spark):
    schema = "plant_id string, timestamp timestamp_ntz, event_type string, batch_id bigint, mass_kg double, fruit_type string, quality_grade string, tunnel_exit_temp_c double"
    d = dt.datetime(2025, 1, 5)
    ev = spark.createDataFrame([
        ("P", d.replace(hour=8), "arrival", 1, 100.0, "kiwi", "A", 1.0),
        ("P", d.replace(hour=9), "arrival", 2, 50.0, "kiwi", "B", 1.0),
        ("P", d.replace(hour=12), "dispatch", 1, 100.0, "kiwi", "A", 1.0),
        ("P", d.replace(hour=12), "dispatch", 2, 20.0, "kiwi", "B", 1.0),
        ("P", d.replace(hour=23, minute=59), "dispatch_eod", 2, 30.0, "kiwi", "B", 1.0),
    ], schema)
    state = spark.createDataFrame([], "plant_id string, fruit_type string, batch_id bigint, arrival_ts timestamp_ntz, mass_kg_initial double, mass_kg_remaining double, quality_grade string, tunnel_exit_temp_c double, first_dispatch_ts timestamp_ntz")
    closed = ledger.lot_lifecycle(ledger.lot_book(ev, state))
    s = lots.batch_summary(closed).orderBy("batch_id").toPandas()
    assert s["weight_loss_pct"].tolist() == [100.0, 40.0]
    assert s["residence_hours"].round(6).tolist() == [4.0, 14.983333]
    # Ending at 23:00 the clearance has not happened: lot 2 stays open with 30 kg.
    book = ledger.lot_book(ev.where(F.col("event_type") != "dispatch_eod"), state)
    open_ = ledger.open_lots(book).toPandas()
    assert open_["batch_id"].tolist() == [2] and open_["mass_kg_remaining"].tolist() == [30.0]


def test_state_json_round_trip(spark, small):
    snap = jobs.open_lot_snapshot(spark, small)
    back_keys, back_lots = ledger.parse_state(snap.select("plant_id", "fruit_type", "next_start", "state_json")
                                              .withColumnRenamed("next_start", "saved_at"))
    a = snap.select("plant_id", "fruit_type", F.explode("active_batches").alias("b")).select(
        "plant_id", "fruit_type", "b.batch_id", "b.mass_kg_remaining", "b.arrival_ts").toPandas()
    b = back_lots.select("plant_id", "fruit_type", "batch_id", "mass_kg_remaining", "arrival_ts").toPandas()
    assert_frames_equal(a, b)
    ids = back_keys.withColumnRenamed("next_batch_id", "back_id").join(snap, ["plant_id", "fruit_type"]).where(
        F.col("next_batch_id") != F.col("back_id")).count()
    assert ids == 0


def test_mass_balance_holds(spark, small):
    audit = jobs.lot_mass_balance_audit(spark, small).where(F.col("initial_kg").isNotNull())
    assert audit.where(~F.col("balanced")).count() == 0


def test_lot_numbers_are_consecutive(spark, small):
    a = jobs.lot_arrivals(spark, small).toPandas()
    for _, g in a.groupby(["plant_id", "fruit_type"]):
        ids = sorted(g["batch_id"])
        assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_grade_draws_are_reproducible_and_weighted(spark):
    rows = [(i, "P", "kiwi", dt.datetime(2025, 3, 1), 1.0, 1.0, None) for i in range(3000)]
    mv = spark.createDataFrame(rows, MOVEMENTS)
    a = ledger.assign_grade(mv).toPandas()
    b = ledger.assign_grade(mv.repartition(7)).toPandas()
    assert_frames_equal(a, b, key=["movement_id"])
    share = a["quality_grade"].value_counts(normalize=True)
    for g, p in ledger.GRADE_WEIGHTS:
        assert abs(share[g] - p) < 0.06
