"""The month's lot ledger run on movements as they arrive.

Movements may arrive in any order, up to the lateness bound late.  Per
plant and fruit, ``applyInPandasWithState`` keeps the open lots, the next
lot number and the movements of days not yet closed.  When the watermark
passes the end of a day, that day is run in movement order: intakes open
lots, shipments drain them first-in first-out, and every lot still open at
23:59 is cleared (except on the month's last day, whose lots carry over).
Each day's events are emitted once, when the day closes.  Carried lots and
the first lot number come from the state saved before the month, joined to
each movement (a stream-static join) and read on a key's first movement.
Land ``opening_movements`` before the month's own, so that keys without
movements are run, and their carried lots cleared, as well.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from reefer.operators.staging import conform_schema
from reefer.sources.schemas import MOVEMENTS
from reefer.streaming.hourly import event_time

TOL = 1e-9
KEY = ["plant_id", "fruit_type"]
EVENTS_SCHEMA = ("plant_id string, timestamp timestamp_ntz, event_type string, batch_id bigint, mass_kg double, "
                 "fruit_type string, quality_grade string, tunnel_exit_temp_c double")
STATE_SCHEMA = "next_id long, lots string, buffer string, next_day string"
DAY_MS = 86_400_000


def _ms(day: pd.Timestamp) -> int:
    return int(pd.Timestamp(day).value // 1_000_000)


def _run_day(key, day, moves, lots, next_id, clear):
    """One day of the ledger; returns (events, open lots, next id)."""
    events = []
    for m in sorted(moves, key=lambda r: (r["ts"], r["movement_id"])):
        ts = pd.Timestamp(m["ts"])
        if m["delta_kg"] > 0:
            lots.append({"batch_id": next_id, "rem": m["delta_kg"], "grade": m["quality_grade"], "temp": m["tunnel_exit_temp_c"]})
            events.append((key[0], ts, "arrival", next_id, m["delta_kg"], key[1], m["quality_grade"], m["tunnel_exit_temp_c"]))
            next_id += 1
        else:
            need = -m["delta_kg"]
            while lots and need > TOL:
                lot = lots[0]
                take = min(lot["rem"], need)
                if take > TOL:
                    events.append((key[0], ts, "dispatch", lot["batch_id"], take, key[1], lot["grade"], lot["temp"]))
                lot["rem"] -= take
                need -= take
                if lot["rem"] <= TOL:
                    lots.pop(0)
    if clear:
        eod = pd.Timestamp(day) + pd.Timedelta(hours=23, minutes=59)
        for lot in lots:
            if lot["rem"] > TOL:
                events.append((key[0], eod, "dispatch_eod", lot["batch_id"], lot["rem"], key[1], lot["grade"], lot["temp"]))
        lots = []
    return events, lots, next_id


def _ledger_fn(month_start: str, month_end: str):
    first, last = pd.Timestamp(month_start), pd.Timestamp(month_end)
    cols = ["plant_id", "timestamp", "event_type", "batch_id", "mass_kg", "fruit_type", "quality_grade", "tunnel_exit_temp_c"]

    def fn(key, pdfs, state):
        if key[0] is None or key[1] is None:
            for _ in pdfs:
                pass
            yield pd.DataFrame(columns=cols)
            return
        rows = [] if state.hasTimedOut else [r for pdf in pdfs for r in pdf.to_dict("records")]
        if state.exists:
            next_id, lots_j, buf_j, next_day = state.get
            lots, buffer = json.loads(lots_j), json.loads(buf_j)
        else:
            carried = next((r["state_json"] for r in rows if isinstance(r.get("state_json"), str)), None)
            s = json.loads(carried) if carried else {}
            next_id = int(s.get("next_batch_id") or 1)
            lots = [{"batch_id": b["batch_id"], "rem": b["mass_kg_remaining"], "grade": b.get("quality_grade"),
                     "temp": b.get("tunnel_exit_temp_c")} for b in sorted(s.get("active_batches", []), key=lambda b: b["batch_id"])
                    if b.get("mass_kg_remaining") is not None and b["mass_kg_remaining"] > TOL]
            buffer, next_day = [], first.isoformat()
        seen = {m["movement_id"] for m in buffer}
        for r in rows:
            ts = pd.Timestamp(r["ts"])
            if r["delta_kg"] == 0 or r["movement_id"] in seen or not (first <= ts.normalize() <= last):
                continue
            seen.add(r["movement_id"])
            buffer.append({"movement_id": int(r["movement_id"]), "ts": ts.isoformat(), "delta_kg": float(r["delta_kg"]),
                           "quality_grade": r.get("quality_grade"),
                           "tunnel_exit_temp_c": None if pd.isna(r.get("tunnel_exit_temp_c")) else float(r["tunnel_exit_temp_c"])})
        wm = state.getCurrentWatermarkMs()
        day = pd.Timestamp(next_day)
        out = []
        while day <= last and _ms(day) + DAY_MS <= wm:
            todays = [m for m in buffer if pd.Timestamp(m["ts"]).normalize() == day]
            buffer = [m for m in buffer if pd.Timestamp(m["ts"]).normalize() != day]
            ev, lots, next_id = _run_day(key, day, todays, lots, next_id, clear=day < last)
            out += ev
            day += pd.Timedelta(days=1)
        state.update((next_id, json.dumps(lots), json.dumps(buffer), day.isoformat()))
        if day <= last:
            state.setTimeoutTimestamp(max(_ms(day) + DAY_MS, wm + 1))
        yield pd.DataFrame(out, columns=cols)

    return fn


def opening_movements(carried: DataFrame, month_start: str) -> DataFrame:
    """A movement of 0 kg at the month's start for every key of ``carried``; it moves nothing but makes the key known."""
    return conform_schema(carried.select(*KEY).distinct().withColumns({
        "movement_id": F.lit(0), "ts": F.lit(month_start), "delta_kg": F.lit(0)}), MOVEMENTS)


def ledger_events(movements: DataFrame, carried: DataFrame, month_start: str, month_end: str,
                  lateness: str = "1 day") -> DataFrame:
    """Streaming month ledger; ``carried`` has key and ``state_json`` as saved before the month."""
    mv = movements.withColumn("event_ts", event_time("ts")).withWatermark("event_ts", lateness)
    joined = mv.join(carried.select(*KEY, "state_json"), KEY, "left")
    return joined.groupBy(*KEY).applyInPandasWithState(
        _ledger_fn(month_start, month_end), EVENTS_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_ledger_stream(movements: DataFrame, carried: DataFrame, month_start: str, month_end: str, table: str,
                      checkpoint: str, lateness: str = "1 day") -> None:
    """Append the month's events to ``table`` as days close; rerun to resume from ``checkpoint``."""
    out = ledger_events(movements, carried, month_start, month_end, lateness)
    q = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(table))
    q.awaitTermination()
