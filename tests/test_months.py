"""Ledger months in turn, the filled closed-lot table, the monthly load, and the reports built on them."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reefer.functions.sitekey import encode_site
from reefer.jobs import ledger as jobs, streams
from reefer.operators import energy, lots, weather
from reefer.plans.backfill import land_missing_slices
from reefer.plans.ledger import run_months
from reefer.plans.monthly import load_month
from reefer.plans.quality import add_closed_lots, fill_closed_lots
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.schemas import BATCHES
from reefer.sources.sinks import read_table
from tests import ledger_queue as queue
from tests.helpers import assert_frames_equal
from tests.test_rebuilds import rows

EVENT_KEY = ["plant_id", "fruit_type", "batch_id", "event_type", "timestamp", "mass_kg"]


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_equals_a_queue_that_runs_on(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_frames_equal(jobs.season_ledger_backfill(spark, root).toPandas(), queue.season(root), key=EVENT_KEY)


@pytest.mark.slow
def test_a_month_run_again_changes_nothing(spark, small):
    out, movements = run_dir(spark, "season"), jobs.season_movements(spark, small)
    tables = run_months(raw_scan(spark, small, "ledger_state"), movements, out, jobs.SEASON[:2])
    before = [rows(t) for t in (tables.events, tables.closed_lots, tables.state)]
    january = tables.state.where("month = '2025-01'")
    again = run_months(january, movements, out, jobs.SEASON[1:2])
    assert [rows(t) for t in (again.events, again.closed_lots, again.state)] == before
    assert before[0] and before[1] and before[2]


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["odd"])
def test_closed_lots_and_what_they_went_through(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    closed = jobs.closed_lot_backfill(spark, root)
    found = closed.toPandas()
    key = ["plant_id", "fruit_type", "batch_id"]
    assert not found.duplicated(key).any() and set(found["source"]) == {"landed", "filled"}
    landed = load(spark, root, "batches").toPandas()
    kept = found[found["source"] == "landed"]
    done = landed[landed["final_dispatch_ts"].notna()]
    assert len(done.merge(kept, on=key)) == len(done)
    assert len(landed.merge(found, on=key)) == len(landed)
    march = jobs.ledger_month_close(spark, root).where("event_type = 'dispatch_eod'").select(*key).distinct()
    assert march.join(closed, key, "left_anti").count() == 0

    t = load(spark, root, "telemetry").toPandas()
    t = t[t["T_pulp"].between(-40, 60)]
    setpoint = {r["fruit_type"]: r["setpoint_c"] for r in load(spark, root, "products").collect()}
    # Lots are set on the times of readings, so that many of them see some.
    times = t.groupby(["plant_id", "fruit_type"])["datetime"].agg(["min", "max"]).reset_index()
    stays = [(r.plant_id, r.fruit_type, i, "A", a.to_pydatetime(), b.to_pydatetime()) for r in times.itertuples() for i, (a, b) in enumerate([
        (r.min, r.max), (r.min + pd.Timedelta(minutes=1), r.min + pd.Timedelta(minutes=3)), (r.min, r.min), (r.max, r.min),
        (r.min + pd.Timedelta(minutes=7), r.min + pd.Timedelta(hours=5, minutes=2)), (r.max + pd.Timedelta(days=9), r.max + pd.Timedelta(days=10))])]
    lot = spark.createDataFrame(stays, "plant_id string, fruit_type string, batch_id long, quality_grade string, arrival_ts timestamp_ntz, final_dispatch_ts timestamp_ntz")
    got = lots.cold_exposure(lot, load(spark, root, "telemetry"), load(spark, root, "products")).collect()
    assert len(got) == len(stays) and any(r["n_readings"] for r in got)
    for r in got:
        x = t[(t["plant_id"] == r["plant_id"]) & (t["fruit_type"] == r["fruit_type"]) & t["datetime"].between(r["arrival_ts"], r["final_dispatch_ts"])]["T_pulp"]
        assert r["n_readings"] == len(x)
        if not len(x):
            assert r["avg_t_pulp"] is None and r["max_t_pulp"] is None and r["warm_share"] is None
            continue
        assert r["avg_t_pulp"] == pytest.approx(x.mean()) and r["max_t_pulp"] == x.max()
        limit = setpoint.get(r["fruit_type"])
        assert r["warm_share"] == (None if limit is None else pytest.approx((x > limit + 2).mean()))


@pytest.mark.slow
def test_loading_a_month_after_its_history(spark, small):
    report = {(r["plant_id"], r["dataset"]): r for r in streams.monthly_load_run(spark, small).collect()}
    events = jobs.ledger_month_close(spark, small).groupBy("plant_id").agg(F.count("*").alias("n"), F.sum("mass_kg").alias("kg")).collect()
    assert len([k for k in report if k[1] == "events"]) == len(events) > 0
    for r in events:
        assert report[r["plant_id"], "events"]["row_count"] == r["n"]
        assert report[r["plant_id"], "events"]["control_total"] == pytest.approx(r["kg"])
    closed = jobs.closed_lot_backfill(spark, small).where("month = '2025-03-01'").groupBy("plant_id").agg(
        F.count("*").alias("n"), F.sum("mass_kg_initial").alias("kg")).collect()
    assert {k[0] for k in report if k[1] == "batches"} == {r["plant_id"] for r in closed}
    for r in closed:
        assert report[r["plant_id"], "batches"]["row_count"] == r["n"]
        assert report[r["plant_id"], "batches"]["control_total"] == pytest.approx(r["kg"])


@pytest.mark.slow
def test_loads_in_turn_equal_one_run(spark, small):
    tables, out = streams.load_sources(spark, small), run_dir(spark, "loads")
    tables["telemetry"] = tables["telemetry"].where("datetime < '2025-03-01'")  # March has none
    names = ("lot_events", "ledger_state", "closed_lots", "raw_telemetry", "weather", "stg_telemetry", "mart_energy_overview", "mart_batch_quality")
    held = lambda: {t: rows(read_table(spark, f"{out}/{t}")) for t in names}
    for month in jobs.SEASON[:2]:
        load_month(tables, out, month)
    before = held()
    load_month(tables, out, jobs.SEASON[2])
    after = held()
    for t in ("lot_events", "ledger_state", "closed_lots", "raw_telemetry", "weather"):
        assert set(before[t]) <= set(after[t])
    assert before["mart_energy_overview"] == after["mart_energy_overview"]
    load_month(tables, out, jobs.SEASON[2])
    assert held() == after
    season = run_months(tables["ledger_state"], tables["movements"], run_dir(spark, "season"), jobs.SEASON)
    assert after["lot_events"] == rows(season.events)
    lot = ["plant_id", "fruit_type", "batch_id"]
    closed = read_table(spark, f"{out}/closed_lots")
    assert rows(closed.select(*lot, "final_dispatch_ts")) == rows(season.closed_lots.select(*lot, "final_dispatch_ts"))
    assert closed.groupBy(*lot).count().where("count > 1").isEmpty()
    assert after["mart_batch_quality"] == rows(lots.batch_quality(lots.batch_summary(closed)))


@pytest.mark.slow
def test_added_lots_replace_open_rows_and_keep_closed_ones(spark):
    at = lambda month, day: dt.datetime(2025, month, day, 5)
    lot = lambda number, arrival, final, kg=10.0: ("p", number, "kiwi", arrival, kg, 0.0, 4.0, "A", final, final)
    frame = lambda r: spark.createDataFrame(r, BATCHES)
    out = run_dir(spark, "lots")
    landed = [lot(1, at(1, 3), at(1, 9)), lot(2, at(1, 30), None), lot(3, at(2, 1), at(2, 4)), lot(4, at(1, 8), None)]
    fill_closed_lots(frame(landed), frame([]), out)
    for _ in range(2):
        table = add_closed_lots(frame([lot(2, at(1, 30), at(2, 2)), lot(3, at(2, 1), at(2, 5), 99.0), lot(5, at(2, 7), at(2, 8))]), out, "2025-02-01")
        found = {r["batch_id"]: (r["month"].month, r["source"], r["mass_kg_initial"]) for r in table.collect()}
        assert table.count() == 5
        assert found == {1: (1, "landed", 10.0), 2: (2, "filled", 10.0), 3: (2, "landed", 10.0), 4: (1, "landed", 10.0), 5: (2, "filled", 10.0)}
        assert rows(read_table(spark, f"{out}/mart_batch_quality")) == rows(lots.batch_quality(lots.batch_summary(table)))


@pytest.mark.slow
def test_backfill_lands_only_missing_telemetry(spark, small):
    raw, out = raw_scan(spark, small, "telemetry"), f"{run_dir(spark, 'missing')}/raw"
    early = raw.where("datetime < '2024-12-01'")
    land_missing_slices(early, out)
    land_missing_slices(raw.withColumn("T_room", F.lit(1.0)), out)
    table = read_table(spark, out)
    assert table.count() == raw.count()
    assert table.where("month < '2024-12' and T_room = 1.0").count() == early.where("T_room = 1.0").count()
    assert table.where("month >= '2024-12' and T_room != 1.0").count() == 0
    assert streams.monthly_backfill_run(spark, small).columns[-1] == "ledger_events"


def test_monthly_drift_by_hand(spark):
    at = lambda month, hour=0: dt.datetime(2025, month, 1, hour)
    hours = spark.createDataFrame([
        ("a", "kiwi", at(1), 2.0, 1.0), ("a", "kiwi", at(1, 5), 2.0, 1.0), ("a", "kiwi", at(1, 6), None, 1.0),
        ("a", "kiwi", at(2), 1.0, 0.0), ("a", "kiwi", at(3), 3.0, 1.0), ("b", "kiwi", at(1), 2.0, 1.0), ("c", "kiwi", at(1), 9.0, 3.0)],
        "plant_id string, fruit_type string, hour_start timestamp_ntz, measured_kw double, expected_kw double")
    found = {(r["plant_id"], r["month"].month): (r["n_hours"], r["power_ratio"], r["ratio_change"], r["rank_in_fruit"])
             for r in energy.monthly_drift(hours).collect()}
    assert found == {("a", 1): (2, 2.0, None, 1), ("a", 2): (1, None, None, None), ("a", 3): (1, 3.0, 1.0, 1),
                     ("b", 1): (1, 2.0, None, 1), ("c", 1): (1, 3.0, None, 3)}


def test_fetch_plan_by_hand(spark):
    key = spark.range(1).select(encode_site(F.lit(1.5), F.lit(-2.5)).alias("k")).first()["k"]
    day = lambda text, hour=3: dt.datetime.fromisoformat(text) + dt.timedelta(hours=hour)
    days = ["2021-03-22", "2025-01-28", "2025-01-30", "2025-01-31", "2025-02-01", "2025-02-02"]
    readings = [(key, day(d)) for d in days] + [("no key", day("2025-01-30"))]
    present = [(key, day("2025-01-30", h)) for h in range(20)] * 2 + [(key, day("2025-02-02", h)) for h in range(24)]
    frame = lambda r: spark.createDataFrame(r, "plant_id string, datetime timestamp_ntz")
    found = sorted((str(r["start_date"]), str(r["end_date"]), r["endpoint"], r["missing_hours"], r["latitude"], r["longitude"])
                   for r in weather.fetch_plan(frame(readings), frame(present), "2025-04-01").collect())
    assert found == [("2025-01-28", "2025-01-28", "historical", 24, 1.5, -2.5), ("2025-01-30", "2025-01-30", "historical", 4, 1.5, -2.5),
                     ("2025-01-31", "2025-02-01", "forecast", 48, 1.5, -2.5)]
