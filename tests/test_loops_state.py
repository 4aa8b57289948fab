"""Lot lifecycles, carried state, mass balance and weather revisions against plain loops."""

import base64
import json
import struct

import numpy as np
import pandas as pd
import pytest

from reefer.jobs import energy, ledger, weather
from tests.helpers import assert_frames_equal

FOLDERS = ["sf0.001", "odd"]
NAT = pd.NaT


def _ts(text):
    return NAT if text in (None, "NaT") else pd.Timestamp(text)


def _book(root):
    ev = pd.read_parquet(f"{root}/lot_events.parquet").drop_duplicates()
    st = pd.read_parquet(f"{root}/ledger_state.parquet").drop_duplicates()
    state, next_ids = {}, {}
    for r in st.itertuples():
        s = json.loads(r.state_json)
        k = (r.plant_id, r.fruit_type)
        next_ids[k] = max(next_ids.get(k, 0), s["next_batch_id"])
        for b in s["active_batches"]:
            state[(*k, b["batch_id"])] = b
    lots = {}
    for k, g in ev.groupby(["plant_id", "fruit_type", "batch_id"]):
        lots[k] = g.sort_values("timestamp")
    book = {}
    for k in set(lots) | set(state):
        g = lots.get(k, pd.DataFrame(columns=ev.columns))
        arr = g[g.event_type == "arrival"]
        c = state.get(k)
        if len(arr):
            a = arr.iloc[0]
            facts = dict(arrival_ts=a.timestamp, mass_kg_initial=a.mass_kg, start=a.mass_kg,
                         quality_grade=a.quality_grade, tunnel_exit_temp_c=a.tunnel_exit_temp_c)
        elif c is not None:
            facts = dict(arrival_ts=_ts(c["arrival_ts"]), mass_kg_initial=c["mass_kg_initial"],
                         start=c["mass_kg_remaining"], quality_grade=c["quality_grade"],
                         tunnel_exit_temp_c=c["tunnel_exit_temp_c"])
        else:
            facts = None
        d = g[g.event_type == "dispatch"]
        e = g[g.event_type == "dispatch_eod"]
        disp = float(d.mass_kg.sum())
        rem = None if facts is None else facts["start"] - disp
        emptied = NAT
        if facts is not None and len(d):
            per_ts = d.groupby("timestamp").mass_kg.sum().cumsum()
            hit = per_ts[facts["start"] - per_ts <= 1e-9]
            emptied = hit.index[0] if len(hit) else NAT
        closed = len(e) > 0 or (len(d) > 0 and rem is not None and rem <= 1e-9)
        firsts = [t for t in [g[g.event_type.isin(["dispatch", "dispatch_eod"])].timestamp.min(),
                              _ts(c["first_dispatch_ts"]) if c else NAT] if not pd.isna(t)]
        book[k] = dict(facts=facts, dispatched=disp, cleared=float(e.mass_kg.sum()), rem=rem, closed=closed,
                       eod=e.timestamp.min() if len(e) else NAT, emptied=emptied,
                       first=min(firsts) if firsts else NAT)
    return book, next_ids, ev


@pytest.mark.parametrize("folder", FOLDERS)
def test_lifecycle_snapshot_and_balance(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    book, next_ids, ev = _book(root)
    life, audit, open_ = [], [], {}
    for k, b in book.items():
        f = b["facts"]
        if b["closed"] and f is not None:
            life.append((k[0], k[2], k[1], f["arrival_ts"], f["mass_kg_initial"], b["rem"], f["tunnel_exit_temp_c"],
                         f["quality_grade"], b["first"], b["eod"] if not pd.isna(b["eod"]) else b["emptied"]))
        init = f["start"] if f is not None else np.nan
        open_kg = 0.0 if b["closed"] else init - b["dispatched"]
        imb = init - b["dispatched"] - b["cleared"] - open_kg
        audit.append((k[0], k[1], k[2], init, b["dispatched"], b["cleared"], open_kg, imb,
                      None if np.isnan(init) else abs(imb) <= 1e-6))
        if not b["closed"] and f is not None:
            open_.setdefault((k[0], k[1]), []).append((k[2], b["rem"]))
    exp = pd.DataFrame(life, columns=["plant_id", "batch_id", "fruit_type", "arrival_ts", "mass_kg_initial",
                                      "mass_kg_remaining", "tunnel_exit_temp_c", "quality_grade", "first_dispatch_ts",
                                      "final_dispatch_ts"])
    assert_frames_equal(ledger.lot_lifecycle(spark, root).toPandas(), exp, key=["plant_id", "fruit_type", "batch_id"])
    exp = pd.DataFrame(audit, columns=["plant_id", "fruit_type", "batch_id", "initial_kg", "dispatched_kg",
                                       "cleared_kg", "open_kg", "imbalance_kg", "balanced"])
    got = ledger.lot_mass_balance_audit(spark, root).toPandas()
    got["balanced"] = got["balanced"].astype(object)
    assert_frames_equal(got, exp, key=["plant_id", "fruit_type", "batch_id"])
    snap = ledger.open_lot_snapshot(spark, root).toPandas()
    keys = set(next_ids) | set(map(tuple, ev[["plant_id", "fruit_type"]].drop_duplicates().values))
    assert set(zip(snap.plant_id, snap.fruit_type)) == keys
    for x in snap.itertuples():
        k = (x.plant_id, x.fruit_type)
        logged = ev[(ev.plant_id == k[0]) & (ev.fruit_type == k[1])].batch_id
        assert x.next_batch_id == max(next_ids.get(k, 1), (logged.max() + 1) if len(logged) else 1)
        lots = sorted(open_.get(k, []))
        assert [b["batch_id"] for b in x.active_batches] == [b for b, _ in lots]
        assert np.allclose([b["mass_kg_remaining"] for b in x.active_batches], [r for _, r in lots])
        assert abs(x.open_mass_kg - sum(r for _, r in lots)) < 1e-6
        back = json.loads(x.state_json)
        assert back["next_batch_id"] == x.next_batch_id and len(back["active_batches"]) == len(lots)


def _payload_rows(root):
    wp = pd.read_parquet(f"{root}/weather_payloads.parquet")
    fields = [("temperature_2m", "T2M"), ("relative_humidity_2m", "RH2M"), ("wind_speed_10m", "WS10M"),
              ("shortwave_radiation", "ALLSKY_SFC_SW_DWN"), ("dewpoint_2m", "T2MDEW"), ("surface_pressure", "PS"),
              ("soil_temperature_54cm", "TSOIL_54CM")]
    rows = []
    for r in wp.itertuples():
        key = base64.urlsafe_b64encode(struct.pack(">dd", r.latitude, r.longitude)).decode().rstrip("=")
        h = json.loads(r.payload)["hourly"]
        for i, t in enumerate(h["time"]):
            vals = []
            for f, name in fields:
                arr = h.get(f) or []
                v = arr[i] if i < len(arr) else None
                v = None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
                vals.append(v / 10.0 if (name == "PS" and v is not None) else v)
            rows.append((r.request_id, r.fetched_at, key, pd.Timestamp(t) if t else NAT, *vals))
    return pd.DataFrame(rows, columns=["request_id", "fetched_at", "plant_id", "datetime", *[n for _, n in fields]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_ingest_and_upsert(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = _payload_rows(root)
    got = weather.weather_payload_ingest(spark, root).toPandas()
    for c in rows.columns[4:]:
        rows[c] = rows[c].astype(float)
    assert_frames_equal(got, rows, key=["request_id", "datetime"])
    latest = rows.dropna(subset=["datetime"]).sort_values(["fetched_at", "request_id"]).groupby(
        ["plant_id", "datetime"]).tail(1)
    sat = pd.read_parquet(f"{root}/satellite.parquet").drop_duplicates()
    for c in sat.columns[2:]:
        sat[c] = sat[c].where(~np.isnan(sat[c]))
    merged = sat.merge(latest[["plant_id", "datetime"]], on=["plant_id", "datetime"], how="left", indicator=True)
    keep = merged[merged["_merge"] == "left_only"].drop(columns="_merge").assign(source="satellite")
    new = latest.drop(columns=["request_id", "fetched_at"]).assign(source="payload")
    exp = pd.concat([keep, new[keep.columns]], ignore_index=True)
    got = weather.weather_revision_upsert(spark, root).toPandas()
    assert_frames_equal(got, exp, key=["plant_id", "datetime"])


def test_energy_per_tonne(spark, small):
    from pyspark.sql import functions as F
    daily = energy.energy_daily(spark, small)
    stock = ledger.stock_on_hand_hourly(spark, small)
    per_day = stock.groupBy("plant_id", "fruit_type", F.to_date("hour_start").alias("date")).agg(
        F.avg("stock_kg").alias("avg_stock_kg")).toPandas()
    d = daily.toPandas().merge(per_day, on=["plant_id", "fruit_type", "date"])
    d["kwh_per_tonne"] = np.where(d["avg_stock_kg"] == 0, np.nan, d["daily_compressor_energy_kwh"] / (d["avg_stock_kg"] / 1000))
    exp = d[["plant_id", "fruit_type", "date", "daily_compressor_energy_kwh", "avg_stock_kg", "kwh_per_tonne"]]
    assert_frames_equal(ledger.energy_per_tonne_daily(spark, small).toPandas(), exp)
