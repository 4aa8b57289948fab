"""Ticks, the empty event chunk and the quality mart from events, each against pandas or its definition."""

import pandas as pd
import pytest

from reefer.jobs import ledger, weather
from reefer.sources.raw import load
from reefer.sources.schemas import LOT_EVENTS, WEATHER_MEASURES
from tests.helpers import assert_frames_equal


def test_ticks_hold_their_minute(spark):
    from reefer.operators.weather import expand_ticks
    minute = pd.Timestamp("2025-01-01 00:07:00")
    row = ("P", minute.to_pydatetime(), 1.5, None, 3.0, 4.0, 5.0, 6.0, 7.0)
    grid = spark.createDataFrame([row], "plant_id string, datetime timestamp_ntz, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES))
    got = expand_ticks(grid).orderBy("datetime").collect()
    assert [r["datetime"] for r in got] == [minute + pd.Timedelta(seconds=s) for s in range(0, 60, 10)]
    assert {(r["minute_start"], *(r[m] for m in WEATHER_MEASURES)) for r in got} == {row[1:]}


def test_six_ticks_a_minute(spark, small):
    assert weather.tick_expansion(spark, small).count() == 6 * weather.weather_minute_grid(spark, small).count()


def test_empty_chunk_keeps_types(spark, small):
    chunk, events = ledger.chunk_schema_conform(spark, small), load(spark, small, "lot_events")
    assert chunk.isEmpty()
    assert [(f.name, f.dataType) for f in chunk.schema] == [(f.name, f.dataType) for f in LOT_EVENTS]
    assert [f.dataType for f in chunk.unionByName(events).schema] == [f.dataType for f in LOT_EVENTS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_mart_from_events(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    lots = ledger.lot_lifecycle(spark, root).toPandas()
    lots = lots[lots["final_dispatch_ts"].notna()]
    lots["month"] = lots["arrival_ts"].dt.to_period("M").dt.start_time.dt.date
    lots["hours"] = (lots["final_dispatch_ts"].dt.floor("min") - lots["arrival_ts"].dt.floor("min")).dt.total_seconds() / 3600
    initial = lots["mass_kg_initial"].astype(float)
    lots["loss"] = (initial - lots["mass_kg_remaining"]) / initial.where(initial != 0) * 100
    expect = lots.groupby(["plant_id", "fruit_type", "quality_grade", "month"], dropna=False).agg(
        batch_count=("batch_id", "size"), total_mass_kg=("mass_kg_initial", "sum"), avg_weight_loss_pct=("loss", "mean"),
        avg_residence_hours=("hours", "mean"), avg_tunnel_exit_temp_c=("tunnel_exit_temp_c", "mean")).reset_index()
    expect["quality_grade"] = expect["quality_grade"].astype(object).where(expect["quality_grade"].notna(), None)
    got = ledger.batch_quality_from_events(spark, root).toPandas()
    got["quality_grade"] = got["quality_grade"].astype(object).where(got["quality_grade"].notna(), None)
    assert len(got)
    assert_frames_equal(got[expect.columns], expect, key=["plant_id", "fruit_type", "quality_grade", "month"])
