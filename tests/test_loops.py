"""Jobs with a fixed result against plain pandas loops over the same raw tables."""

import json

import numpy as np
import pandas as pd
import pytest

from reefer.jobs import curves, enrich, ledger, weather
from reefer.sources.sinks import read_table
from tests.helpers import assert_frames_equal

FOLDERS = ["sf0.001", "odd"]


def _nan_to_none(df):
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].where(~np.isnan(df[c]))
    return df


def _readings(root):
    t = pd.read_parquet(f"{root}/telemetry.parquet").drop_duplicates()
    return _nan_to_none(t).sort_values(["plant_id", "room_id", "datetime"]).reset_index(drop=True)


def _moves(root):
    m = pd.read_parquet(f"{root}/movements.parquet").drop_duplicates()
    m["day"] = m["ts"].dt.normalize()
    return m.sort_values(["plant_id", "fruit_type", "ts", "movement_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_folds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    m = _moves(root)
    fac = pd.read_parquet(f"{root}/facilities.parquet").set_index("plant_id")
    prod = pd.read_parquet(f"{root}/products.parquet").set_index("fruit_type")
    bal, blend = [], []
    for (p, f, d), g in m.groupby(["plant_id", "fruit_type", "day"]):
        cap = fac["capacity_kg"].get(p, np.nan)
        cap = 100000.0 if pd.isna(cap) else cap
        mn = fac["min_shipment_kg"].get(p, np.nan)
        mn = 5000.0 if pd.isna(mn) else mn
        stock, mass, temp = 0.0, 0.0, None
        for x in g.itertuples():
            if x.delta_kg > 0:
                a = 0.0 if stock >= cap else min(x.delta_kg, cap - stock)
            else:
                r = -x.delta_kg
                if stock <= mn:
                    a = 0.0
                else:
                    mm = min(r, stock)
                    a = -mm if (mm > mn or mm == stock) else 0.0
            stock += a
            bal.append((p, f, x.movement_id, x.ts, a, stock))
            t_in = x.tunnel_exit_temp_c
            if pd.isna(t_in):
                t_in = prod["tunnel_exit_temp_c"].get(f, np.nan)
            if x.delta_kg > 0:
                if not pd.isna(t_in):
                    temp = t_in if mass == 0 else (None if temp is None else (mass * temp + x.delta_kg * t_in) / (mass + x.delta_kg))
                mass += x.delta_kg
            else:
                mass = max(0.0, mass + x.delta_kg)
            blend.append((p, f, x.movement_id, x.ts, mass, np.nan if temp is None else temp))
    exp = pd.DataFrame(bal, columns=["plant_id", "fruit_type", "movement_id", "ts", "applied_kg", "stock_after_kg"])
    assert_frames_equal(ledger.stock_balance(spark, root).toPandas(), exp, key=["movement_id"])
    exp = pd.DataFrame(blend, columns=["plant_id", "fruit_type", "movement_id", "ts", "stock_kg", "stock_temp_c"])
    assert_frames_equal(ledger.intake_temperature_blend(spark, root).toPandas(), exp, key=["movement_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_stock(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ev = pd.read_parquet(f"{root}/lot_events.parquet").drop_duplicates()
    st = pd.read_parquet(f"{root}/ledger_state.parquet").drop_duplicates()
    opening = {}
    for r in st.itertuples():
        s = json.loads(r.state_json)
        opening[(r.plant_id, r.fruit_type)] = opening.get((r.plant_id, r.fruit_type), 0.0) + sum(
            b["mass_kg_remaining"] for b in s["active_batches"])
    keys = set(opening) | set(map(tuple, ev[["plant_id", "fruit_type"]].drop_duplicates().values))
    hours = pd.date_range("2025-01-01 00:00", "2025-02-28 23:00", freq="h")
    sign = ev["event_type"].map({"arrival": 1.0, "dispatch": -1.0, "dispatch_eod": -1.0}).fillna(0.0)
    ev = ev.assign(signed=sign * ev["mass_kg"])
    rows = []
    for k in keys:
        e = ev[(ev.plant_id == k[0]) & (ev.fruit_type == k[1])].sort_values("timestamp")
        ts, val = e["timestamp"].to_numpy(), e["signed"].to_numpy()
        cum = np.concatenate([[0.0], np.cumsum(val)])
        idx = np.searchsorted(ts, (hours + pd.Timedelta(hours=1)).to_numpy(), side="left")
        for h, i in zip(hours, idx):
            rows.append((k[0], k[1], h, opening.get(k, 0.0) + cum[i]))
    exp = pd.DataFrame(rows, columns=["plant_id", "fruit_type", "hour_start", "stock_kg"])
    assert_frames_equal(ledger.stock_on_hand_hourly(spark, root).toPandas(), exp, key=["plant_id", "fruit_type", "hour_start"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_minute_grid_against_numpy(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    s = _nan_to_none(pd.read_parquet(f"{root}/satellite.parquet").drop_duplicates())
    got = weather.weather_minute_grid(spark, root)
    plants = sorted(s["plant_id"].unique())[:3]
    g = got.where(got.plant_id.isin(plants)).toPandas()
    for p in plants:
        sp = s[s.plant_id == p].sort_values("datetime")
        gp = g[g.plant_id == p].sort_values("datetime")
        grid = pd.date_range(sp.datetime.min(), sp.datetime.max(), freq="min")
        assert list(gp["datetime"]) == list(grid)
        x = grid.to_numpy().astype("datetime64[s]").astype("int64").astype(float)
        for m in ["T2M", "PS", "TSOIL_54CM"]:
            obs = sp[~sp[m].isna()]
            if obs.empty:
                assert gp[m].isna().all()
                continue
            xo = obs["datetime"].to_numpy().astype("datetime64[s]").astype("int64").astype(float)
            exp = np.interp(x, xo, obs[m].to_numpy(float))
            exp[x < xo[0]] = np.nan
            assert np.allclose(gp[m].to_numpy(float), exp, equal_nan=True, atol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_psychrometrics_and_compressor(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    t = _readings(root).drop_duplicates(["plant_id", "room_id", "datetime"])
    s = _nan_to_none(pd.read_parquet(f"{root}/satellite.parquet").drop_duplicates()).sort_values("datetime")
    j = pd.merge_asof(t.sort_values("datetime"), s.rename(columns={"datetime": "wdt"}), left_on="datetime",
                      right_on="wdt", by="plant_id", direction="backward")
    T, RH, P = j["T_room"].astype(float), j["RH_room"].astype(float), j["PS"].astype(float) * 1000
    ps = 610.78 * np.exp(17.27 * T / (T + 237.3))
    pw = RH * ps
    w = 0.622 * pw / (P - pw)
    rho = P / ((8.314 / 0.02897) * (1 + 0.608 * w) * (T + 273.15))
    exp = pd.DataFrame({"plant_id": j.plant_id, "room_id": j.room_id, "datetime": j.datetime, "p_sat_pa": ps,
                        "p_w_pa": pw, "humidity_ratio": w, "air_density_kg_m3": rho, "h_fg_j_kg": 1000 * (2501 - 2.361 * T)})
    assert_frames_equal(enrich.psychrometric_enrich(spark, root).toPandas(), exp, key=["plant_id", "room_id", "datetime"])
    h = t.assign(hour_start=t["datetime"].dt.floor("h")).groupby(["plant_id", "fruit_type", "hour_start"]).agg(
        t_room=("T_room", "mean"), duty=("cooling_call", "mean"), w=("W_compressor_kw", "mean")).reset_index()
    h = pd.merge_asof(h.sort_values("hour_start"), s[["plant_id", "datetime", "T2M"]], left_on="hour_start",
                      right_on="datetime", by="plant_id", direction="backward")
    fac = pd.read_parquet(f"{root}/facilities.parquet")[["plant_id", "rated_cooling_w"]]
    h = h.merge(fac, on="plant_id", how="left")
    te, tc = h.t_room - 8 + 273.15, h.T2M + 12 + 273.15
    cop = np.where(tc <= te, 0.5, np.maximum(0.55 * te / (tc - te), 0.5))
    cop = np.where(te.isna() | tc.isna(), np.nan, cop)
    cap = h.rated_cooling_w.fillna(22000.0) * (1 - 0.007 * (h.T2M - 35))
    kw = cap * h.duty / (1000 * cop)
    exp = pd.DataFrame({"plant_id": h.plant_id, "fruit_type": h.fruit_type, "hour_start": h.hour_start,
                        "ambient_c": h.T2M, "expected_cop": cop, "capacity_w": cap, "expected_kw": kw,
                        "condenser_kw": kw + cap * h.duty / 1000, "measured_kw": h.w})
    assert_frames_equal(enrich.compressor_expected_efficiency(spark, root).toPandas(), exp,
                        key=["plant_id", "fruit_type", "hour_start"])


def test_respiration_at_pulp_against_numpy(spark, small):
    got = curves.respiration_at_pulp(spark, small).toPandas()
    fit = curves.respiration_q10_fit(spark, small).toPandas().set_index("fruit")
    resp = pd.read_parquet(f"{small}/respiration.parquet").set_index("fruit")
    for x in got.sample(300, random_state=1).itertuples():
        if x.fruit_type not in resp.index or pd.isna(x.t_pulp):
            assert pd.isna(x.respiration_mg_kg_h)
            continue
        row = resp.loc[x.fruit_type]
        knots = [(float(c[2:-1]), row[c]) for c in resp.columns if not pd.isna(row[c])]
        if not knots:
            assert pd.isna(x.respiration_mg_kg_h)
            continue
        ts = [k[0] for k in knots]
        T = x.t_pulp
        if T in ts:
            exp = dict(knots)[T]
        elif ts[0] < T < ts[-1]:
            i = np.searchsorted(ts, T)
            (t1, r1), (t2, r2) = knots[i - 1], knots[i]
            exp = r1 * (r2 / r1) ** ((T - t1) / (t2 - t1))
        else:
            f = fit.loc[x.fruit_type]
            c = min(max(T, f.t_lo_c), f.t_hi_c)
            exp = f.r_ref * f.q10 ** ((c - f.t_ref_c) / 10)
        assert abs(exp - x.respiration_mg_kg_h) < 1e-6 * max(1, abs(exp))
