"""Brute-force queue versions of the ledger, the plain loop the Spark jobs must equal."""
import json

import pandas as pd

def mv_log(root):
    m = pd.read_parquet(f"{root}/movements.parquet").drop_duplicates()
    m["day"] = m.ts.dt.normalize()
    return m.sort_values(["plant_id","fruit_type","ts","movement_id"])

def fifo(root):
    m = mv_log(root)
    disp, clear = [], []
    for (p, f), g in m.groupby(["plant_id","fruit_type"]):
        last_day = g.day.max()
        for d, gd in g.groupby("day"):
            lots = []
            for r in gd.itertuples():
                if r.delta_kg > 0:
                    lots.append([r.movement_id, r.delta_kg])
                else:
                    need = -r.delta_kg
                    while lots and need > 1e-9:
                        take = min(lots[0][1], need)
                        if take > 1e-9:
                            disp.append((p, f, r.movement_id, lots[0][0], r.ts, take))
                        lots[0][1] -= take; need -= take
                        if lots[0][1] <= 1e-9: lots.pop(0)
            if d < last_day:
                for lid, rem in lots:
                    if rem > 1e-9:
                        clear.append((p, f, lid, d + pd.Timedelta(hours=23, minutes=59), rem))
    return (pd.DataFrame(disp, columns=["plant_id","fruit_type","shipment_id","lot_id","ts","mass_kg"]),
            pd.DataFrame(clear, columns=["plant_id","fruit_type","lot_id","ts","mass_kg"]))


def month_close(root, month_start="2025-03-01", month_end="2025-03-31"):
    st = pd.read_parquet(f"{root}/ledger_state.parquet").drop_duplicates()
    ev = pd.read_parquet(f"{root}/lot_events.parquet").drop_duplicates()
    lots = {}   # key -> {bid: dict}
    nxt = {}
    for r in st.itertuples():
        s = json.loads(r.state_json); k = (r.plant_id, r.fruit_type)
        nxt[k] = max(nxt.get(k, 1), s["next_batch_id"])
        for b in s["active_batches"]:
            lots.setdefault(k, {})[b["batch_id"]] = dict(start=b["mass_kg_remaining"], grade=b["quality_grade"], temp=b["tunnel_exit_temp_c"], arr=True)
    for k, g in ev.groupby(["plant_id","fruit_type"]):
        nxt[k] = max(nxt.get(k, 1), g.batch_id.max() + 1)
        for r in g[g.event_type == "arrival"].sort_values("timestamp").itertuples():
            d = lots.setdefault(k, {})
            if r.batch_id not in d or not d[r.batch_id].get("from_ev"):
                d[r.batch_id] = dict(start=r.mass_kg, grade=r.quality_grade, temp=r.tunnel_exit_temp_c, arr=True, from_ev=True)
    closed = set()
    disp = {}
    for r in ev.sort_values("timestamp").itertuples():
        k = (r.plant_id, r.fruit_type)
        if r.event_type == "dispatch_eod": closed.add((k, r.batch_id))
        if r.event_type == "dispatch":
            disp[(k, r.batch_id)] = disp.get((k, r.batch_id), 0) + r.mass_kg
            if k in lots and r.batch_id in lots[k] and lots[k][r.batch_id]["start"] - disp[(k, r.batch_id)] <= 1e-9:
                closed.add((k, r.batch_id))
    carried = {}
    for k, d in lots.items():
        for bid, info in sorted(d.items()):
            if (k, bid) in closed: continue
            rem = info["start"] - disp.get((k, bid), 0.0)
            carried.setdefault(k, []).append([bid, rem, info["grade"], info["temp"]])
    mv = pd.read_parquet(f"{root}/movements.parquet").drop_duplicates()
    return run_month(carried, nxt, mv, month_start, month_end)


COLUMNS = ["plant_id","timestamp","event_type","batch_id","mass_kg","fruit_type","quality_grade","tunnel_exit_temp_c"]


def run_month(carried, nxt, mv, month_start, month_end):
    """The month's events; ``carried`` and ``nxt`` (by key) are left as the month ends."""
    mv = mv[(mv.ts >= month_start) & (mv.ts < pd.Timestamp(month_end) + pd.Timedelta(days=1))]
    mv = mv.sort_values(["ts", "movement_id"])
    out = []
    keys = set(carried) | set(map(tuple, mv[["plant_id","fruit_type"]].drop_duplicates().values))
    days = pd.date_range(month_start, month_end)
    for k in keys:
        q = list(carried.get(k, []))
        nid = nxt.get(k, 1)
        g = mv[(mv.plant_id == k[0]) & (mv.fruit_type == k[1])]
        for d in days:
            gd = g[g.ts.dt.normalize() == d]
            for r in gd.itertuples():
                if r.delta_kg > 0:
                    q.append([nid, r.delta_kg, r.quality_grade, r.tunnel_exit_temp_c])
                    out.append((k[0], r.ts, "arrival", nid, r.delta_kg, k[1], r.quality_grade, r.tunnel_exit_temp_c)); nid += 1
                else:
                    need = -r.delta_kg
                    while q and need > 1e-9:
                        take = min(q[0][1], need)
                        if take > 1e-9: out.append((k[0], r.ts, "dispatch", q[0][0], take, k[1], q[0][2], q[0][3]))
                        q[0][1] -= take; need -= take
                        if q[0][1] <= 1e-9: q.pop(0)
            if d < pd.Timestamp(month_end):
                for b in q:
                    if b[1] > 1e-9: out.append((k[0], d + pd.Timedelta(hours=23, minutes=59), "dispatch_eod", b[0], b[1], k[1], b[2], b[3]))
                q = []
        carried[k], nxt[k] = q, nid
    return pd.DataFrame(out, columns=COLUMNS)


def season(root):
    """January to March in turn: the first two months' movements come from the event log."""
    carried, nxt = {}, {}
    for r in pd.read_parquet(f"{root}/ledger_state.parquet").drop_duplicates().itertuples():
        s = json.loads(r.state_json)
        nxt[r.plant_id, r.fruit_type] = s["next_batch_id"]
        carried[r.plant_id, r.fruit_type] = [[b["batch_id"], b["mass_kg_remaining"], b["quality_grade"], b["tunnel_exit_temp_c"]]
                                             for b in sorted(s["active_batches"], key=lambda b: b["batch_id"])]
    ev = pd.read_parquet(f"{root}/lot_events.parquet").drop_duplicates().rename(columns={"timestamp": "ts"})
    intakes = ev[ev.event_type == "arrival"].rename(columns={"batch_id": "movement_id", "mass_kg": "delta_kg"})
    ships = ev[ev.event_type == "dispatch"].groupby(["plant_id", "fruit_type", "ts"], as_index=False).mass_kg.sum()
    ships["delta_kg"], ships["movement_id"] = -ships.mass_kg, 10**15
    logged = pd.concat([intakes, ships])
    recorded = pd.read_parquet(f"{root}/movements.parquet").drop_duplicates()
    return pd.concat([run_month(carried, nxt, logged, "2025-01-01", "2025-01-31"), run_month(carried, nxt, logged, "2025-02-01", "2025-02-28"),
                      run_month(carried, nxt, recorded, "2025-03-01", "2025-03-31")])
