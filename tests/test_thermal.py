"""Thermal formulas against numpy evaluations of the same physics on made-up rows, and noise properties."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reefer.functions import physics
from reefer.functions.columns import hash_normal
from reefer.jobs import thermal as jobs
from reefer.operators import thermal


def _one(spark, **cols):
    return spark.createDataFrame(pd.DataFrame({k: [v] for k, v in cols.items()}))


def test_door_flow(spark):
    # A made-up outer door 3.5 x 4 m, warm side 1.15 kg/m3, cold side 1.27 kg/m3, wind 3 m/s.
    df = _one(spark, a=14.0, h=4.0, rw=1.15, rc=1.27, wind=3.0)
    got = df.select(thermal.door_flow(F.col("a"), F.col("h"), F.col("rw"), F.col("rc"), F.col("wind"),
                                      F.lit(True)).alias("q")).first().q
    r = 1.15 / 1.27
    buoy = 0.221 * 14 * math.sqrt(9.81 * 4) * math.sqrt(1 - r) * (2 / (1 + r ** (-1 / 3))) ** 1.5
    assert abs(got - math.hypot(buoy, 0.15 * 14 * 3)) < 1e-9


def test_envelope_loads(spark):
    hours = _one(spark, plant_id="P", avg_t_room=2.0, t_amb=25.0, ghi=400.0, wind=2.0, t_soil=20.0, pressure_pa=100000.0)
    fac = _one(spark, plant_id="P", room_length_m=20.0, room_width_m=15.0, room_height_m=6.0, rated_cooling_w=22000.0)
    r = thermal.envelope_loads(hours, fac, 22000.0).first()
    h_o = 5.7 + 3.8 * 2
    u = lambda hi, ho: 1 / (1 / ho + 1 / 0.225 + 1 / hi)
    assert abs(r.wall_w - u(8, h_o) * (2 * 20 * 6 + 15 * 6) * 23) < 1e-6
    assert abs(r.inner_wall_w - u(8, 8) * 15 * 6 * (10 + 0.2 * 25 - 2)) < 1e-6
    assert abs(r.roof_w - u(6, h_o) * 20 * 15 * (25 + 0.6 * 400 / h_o - 2)) < 1e-6
    assert abs(r.floor_w - 0.75 * 20 * 15 * 18) < 1e-6
    assert abs(r.fan_w - 440.0) < 1e-9
    rho = 100000.0 / ((8.314 / 0.02897) * 298.15)
    assert abs(r.leakage_w - 2 / 86400 * 1800 * rho * 1006 * 23) < 1e-6
    assert abs(r.total_w - (r.wall_w + r.inner_wall_w + r.roof_w + r.floor_w + r.leakage_w + r.fan_w)) < 1e-6


def test_coil_split_condensing(spark):
    df = _one(spark, T_room=2.0, RH_room=0.95, T_evap_out_air=0.5, cooling_call=1, humidifier_call=0,
              t_coil_ref_c=-2.0, pressure_pa=101325.0)
    r = thermal.coil_split(df, F.lit(10000.0)).first()
    psat = lambda t: 610.78 * math.exp(17.27 * t / (t + 237.3))
    w = 0.622 * 0.95 * psat(2) / (101325 - 0.95 * psat(2))
    t_coil = -2 + 0.2 * 4
    w_sat = 0.622 * psat(t_coil) / (101325 - psat(t_coil))
    assert w > w_sat and r.condensing == 1
    assert abs(r.latent_w - 8000.0) < 1e-9 and abs(r.sensible_w - 2000.0) < 1e-9
    assert abs(r.condensate_kg_s - 8000.0 / (1000 * (2501 - 2.361 * 2.0))) < 1e-12


def test_produce_load(spark):
    df = _one(spark, stock_kg=10000.0, r_mg_kg_h=30.0, T_pulp=3.0, T_room=1.0, pressure_pa=100000.0, RH_room=0.9,
              cp_fruit_j_kg_k=3600.0, k_p=2.5e-10, room_volume_m3=1800.0)
    r = thermal.produce_load(df).first()
    assert abs(r.respiration_heat_w - 30 * 10000 * 10.61 / 3600) < 1e-9
    assert abs(r.fruit_to_air_w - 10000 * 3600 * math.log(8) / 86400 * 2) < 1e-6
    co2 = 30 * 1e-3 / 44 * 8.314 * 276.15 / 100000 * 1e6
    free = 1800 * min(1, max(0.05, 1 - 10000 / (250 * 1800)))
    assert abs(r.co2_ml_kg_h - co2) < 1e-9
    assert abs(r.co2_ppm_per_h - co2 * 10000 / (free * 1000) * 1000) < 1e-6
    assert abs(r.o2_pct_per_h - r.co2_ppm_per_h / 1e4) < 1e-12


def test_noise_is_reproducible_bounded_and_scaled(spark, data_root):
    root = f"{data_root}/sf0.01"
    a = jobs.readings_noise_perturb(spark, root)
    b = a.repartition(5)
    cols = ["plant_id", "room_id", "datetime", "T_pulp", "RH_room", "m_dot_evap_air_kg_s"]
    pa = a.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    pb = b.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    assert np.allclose(pa["T_pulp"], pb["T_pulp"], equal_nan=True)
    assert ((pa["RH_room"] >= 0) & (pa["RH_room"] <= 1) | pa["RH_room"].isna()).all()
    assert ((pa["m_dot_evap_air_kg_s"] >= 0.1) | pa["m_dot_evap_air_kg_s"].isna()).all()
    raw = pd.read_parquet(f"{root}/telemetry.parquet").drop_duplicates(["plant_id", "room_id", "datetime"])
    m = pa.merge(raw[["plant_id", "room_id", "datetime", "T_pulp"]], on=["plant_id", "room_id", "datetime"],
                 suffixes=("", "_raw"))
    d = (m["T_pulp"] - m["T_pulp_raw"]).dropna()
    assert abs(d.std() - 0.04) < 0.004 and abs(d.mean()) < 0.002


def test_noise_of_all_channels_comes_from_one_expression(spark):
    row = spark.sql("select 'p' plant_id, 'r' room_id, timestamp_ntz'2025-01-01 00:00:10' datetime, 1 cooling_call, 0.9D RH_room, 0.9D RH_evap_out, "
                    + ", ".join(f"5.0D {c}" for c in ("T_room", "T_pulp", "T_evap_in_air", "T_evap_out_air", "CO2_ppm", "O2_pct", "W_compressor_kw", "m_dot_evap_air_kg_s")))
    noisy = thermal.perturb(row.repartition(1))
    assert noisy._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 2  # the draws' two uniforms
    expected = row.select(5.0 + 0.04 * hash_normal("11:T_pulp", "plant_id", "room_id", "datetime")).first()[0]
    assert noisy.first()["T_pulp"] == expected and noisy.columns == row.columns


def test_water_loss_resets_daily(spark, data_root):
    w = jobs.daily_water_loss(spark, f"{data_root}/sf0.01").toPandas().sort_values(["plant_id", "fruit_type", "hour_start"])
    for _, g in w.groupby(["plant_id", "fruit_type", "date"]):
        assert np.allclose(g["water_loss_kg"], g["transpiration_kg_h"].cumsum())
    assert (w["transpiration_kg_h"] >= 0).all()


def test_saturation_matches_formula(spark):
    r = spark.range(1).select(physics.p_sat(F.lit(10.0)).alias("p")).first().p
    assert abs(r - 610.78 * math.exp(17.27 * 10 / 247.3)) < 1e-9


def test_both_doors_open_raise_air_only(spark):
    # Made-up room: outer door open 10:00-10:10, inner door 10:05-10:15, one hour of climate and weather.
    import datetime as dt
    t = dt.datetime(2025, 1, 1, 10, 0)
    spans = spark.createDataFrame([("P", "R", "ext", t, t + dt.timedelta(minutes=10), 1),
                                   ("P", "R", "int", t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=15), 1)],
                                  "plant_id string, room_id string, door string, span_start timestamp_ntz, span_end timestamp_ntz, openings long")
    hours = spark.createDataFrame([("P", "R", t, 2.0, 0.9, 25.0, 0.6, 3.0, 100000.0)],
                                  "plant_id string, room_id string, hour_start timestamp_ntz, avg_t_room double, avg_rh_room double, t_amb double, rh_amb double, wind double, pressure_pa double")
    fac = spark.createDataFrame([("P", 3.5, 4.0, 3.0, 3.5)],
                                "plant_id string, outer_door_w_m double, outer_door_h_m double, inner_door_w_m double, inner_door_h_m double")
    out = thermal.door_infiltration(spans, hours, fac).toPandas().set_index("door")
    alone = thermal.door_infiltration(spans.where("door = 'ext'"), hours, fac).toPandas().set_index("door")
    assert abs(out.loc["ext", "air_kg"] / alone.loc["ext", "air_kg"] - (600 + 0.15 * 300) / 600) < 1e-9
    assert abs(out.loc["ext", "heat_kj"] - alone.loc["ext", "heat_kj"]) < 1e-9


def test_door_seconds_match_a_count_of_seconds(spark):
    # Made-up openings of two doors in two rooms: repeated, overlapping, touching, over midnight and of no length.
    import datetime as dt
    import random
    rng, start = random.Random(5), dt.datetime(2025, 1, 1, 21, 0)
    rows = [(f"P{k % 2}", "R", rng.choice(["ext", "int"]), start + dt.timedelta(seconds=(a := rng.randrange(15000))),
             start + dt.timedelta(seconds=a + rng.choice([0, 7, 60, 600, 5000]))) for k in range(60)]
    rows += rows[:7]
    got = thermal.door_seconds(spark.createDataFrame(
        rows, "plant_id string, room_id string, door string, span_start timestamp_ntz, span_end timestamp_ntz")).collect()
    seconds = {}
    for plant, _, door, a, b in rows:
        seconds.setdefault((plant, door), set()).update(range(int((a - start).total_seconds()), int((b - start).total_seconds())))
    want = {}
    for (plant, door), opened in seconds.items():
        other = seconds.get((plant, "int" if door == "ext" else "ext"), set())
        for t in opened:
            n = want.setdefault((plant, door, start + dt.timedelta(hours=t // 3600)), [0, 0])
            n[0] += 1
            n[1] += t in other
    assert {(r.plant_id, r.door, r.hour_start): [r.open_s, r.both_s] for r in got} == want


def test_door_openings_are_read_once_and_never_joined_with_themselves(spark, small):
    plan = jobs.door_infiltration_hourly(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("door_openings") == 1 and plan.count("room-hours") == 1


def test_heat_loads_join_the_right_hour_and_rooms(spark, small):
    """Envelope, coil and produce loads carry the weather and stock of their own plant and hour."""
    hours = jobs.heat_load_breakdown_hourly(spark, small).toPandas()
    sat = pd.read_parquet(f"{small}/satellite.parquet").drop_duplicates(["plant_id", "datetime"])
    m = hours.merge(sat[["plant_id", "datetime", "T2M"]], left_on=["plant_id", "hour_start"], right_on=["plant_id", "datetime"])
    assert len(m) and np.allclose(m["ambient_c"], m["T2M"], equal_nan=True)
    coil = jobs.coil_load_split_hourly(spark, small).toPandas()
    assert set(map(tuple, coil[["plant_id", "fruit_type", "hour_start"]].values)) == set(map(tuple, hours[["plant_id", "fruit_type", "hour_start"]].values))
    from reefer.jobs.ledger import stock_on_hand_hourly
    produce = jobs.produce_heat_load(spark, small).toPandas()
    produce["hour_start"] = produce["datetime"].dt.floor("h")
    stock = stock_on_hand_hourly(spark, small).toPandas()
    rooms = pd.read_parquet(f"{small}/telemetry.parquet").groupby(["plant_id", "fruit_type"])["room_id"].nunique().rename("n")
    m = produce.merge(stock, on=["plant_id", "fruit_type", "hour_start"], suffixes=("", "_all")).join(rooms, on=["plant_id", "fruit_type"])
    assert np.allclose(m["stock_kg"] * m["n"], m["stock_kg_all"])


def test_heat_balance_adds_up(spark, small):
    p = jobs.heat_balance_hourly(spark, small).toPandas()
    assert p.groupby(["plant_id", "fruit_type", "hour_start"]).size().max() == 1
    total = p["envelope_w"] + p["door_w"] + p["respiration_w"].fillna(0.0)
    assert np.allclose(p["load_w"], total, equal_nan=True)
    ok = p.dropna(subset=["removed_w", "load_w"])
    assert np.allclose(ok["explained_share"], ok["load_w"] / ok["removed_w"])
