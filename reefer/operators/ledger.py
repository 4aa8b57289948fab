"""The lot ledger: lot numbering, first-in first-out allocation, nightly
clearance, lot lifecycles, carried state and stock folds.

FIFO without a loop.  Within a key and day, let S be cumulative intake and
D cumulative requests in movement order.  Served demand is
E = D - max(0, running max of (D - S)): unmet demand is dropped, never
back-ordered.  The x-th kilogram served comes from the x-th kilogram
received, so a lot owns the interval (S - mass, S] and a shipment owns
(E_prev, E] on the same axis; every overlap is one dispatch.  The overlaps
come from sorting both sets of interval ends together and filling each
elementary segment with the next lot end and next shipment end at or after
it (two running windows), so the work is linear in a key-day's movements.
Amounts run in decimal(28,9) so float residue cannot create dispatches;
every sum and difference is cast back, because Spark gives it fewer decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefer.functions.columns import hash_uniform, micros
from reefer.operators.dims import fruit_dim
from reefer.sources.schemas import LOT_EVENTS, STATE_JSON

KEY = ["plant_id", "fruit_type"]
KD = [*KEY, "day"]
DEC = "decimal(28,9)"
TOL = 1e-9
EOD_TIME = "23:59:00"


def day_end(day) -> Column:
    """23:59 of ``day``, the last tick of the ledger's day."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_add("MINUTE", F.lit(23 * 60 + 59), F.to_timestamp_ntz(d))


def movement_log(movements: DataFrame) -> DataFrame:
    """Distinct movements with their calendar day."""
    return movements.distinct().withColumn("day", F.to_date("ts"))


# Added to the numbers of shipments rebuilt from events, so that they come after all intakes of their time.
AFTER_INTAKES = 1 << 62


def movements_from_events(events: DataFrame) -> DataFrame:
    """The movements behind an event log.

    Each arrival is an intake, numbered by its lot; what a key dispatched at
    one time was one shipment request.  Nightly clearances are no movements:
    the ledger makes them again.
    """
    ev = events.distinct()
    intakes = ev.where("event_type = 'arrival'").select(
        F.col("batch_id").alias("movement_id"), *KEY, F.col("timestamp").alias("ts"), F.col("mass_kg").alias("delta_kg"),
        "tunnel_exit_temp_c", "quality_grade")
    # Exact sums, so that every run asks for the same mass.
    requests = ev.where("event_type = 'dispatch'").groupBy(*KEY, F.col("timestamp").alias("ts")).agg(
        (-F.sum(F.col("mass_kg").cast("decimal(28,12)"))).cast("double").alias("delta_kg"))
    shipments = requests.withColumn("movement_id", F.lit(AFTER_INTAKES) + micros("ts"))
    return intakes.unionByName(shipments, allowMissingColumns=True)


# --------------------------------------------------------------------------- FIFO allocation

def fifo_allocate(flows: DataFrame, materialize=lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Allocate shipments to lots first-in first-out within each key and day.

    ``flows`` rows: key, ``day``, ordering ``grp``, ``seq_ts``, ``seq_id``,
    ``kind`` ('lot' or 'ship'), ``id`` and a positive ``amount`` (decimal).
    Returns (allocations: key, day, lot_id, ship_id, mass_kg;
    remainders: key, day, lot_id, remaining_kg after the day's last movement).
    ``materialize`` is applied to the windowed flows both results read.
    """
    order = ["grp", "seq_ts", "seq_id", "kind"]
    w = Window.partitionBy(*KD).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_lot = F.col("kind") == "lot"
    f = flows.where(F.col("amount") > 0).withColumns({
        "S": F.sum(F.when(is_lot, F.col("amount")).otherwise(F.lit(0).cast(DEC))).over(w).cast(DEC),
        "D": F.sum(F.when(~is_lot, F.col("amount")).otherwise(F.lit(0).cast(DEC))).over(w).cast(DEC),
    })
    f = f.withColumn("U", F.greatest(F.lit(0).cast(DEC), F.max((F.col("D") - F.col("S")).cast(DEC)).over(w)))
    f = f.withColumn("E", (F.col("D") - F.col("U")).cast(DEC))
    prev_e = F.coalesce(F.lag("E").over(Window.partitionBy(*KD).orderBy(*order)), F.lit(0).cast(DEC))
    f = materialize(f.withColumn("served", (F.col("E") - prev_e).cast(DEC)))
    ends = f.select(
        *KD,
        F.when(is_lot, F.col("S")).otherwise(F.col("E")).alias("pos"),
        F.when(is_lot, F.col("id")).alias("lot_end"),
        F.when(~is_lot & (F.col("served") > 0), F.col("id")).alias("ship_end"),
    ).where(F.col("lot_end").isNotNull() | F.col("ship_end").isNotNull())
    pts = ends.groupBy(*KD, "pos").agg(F.max("lot_end").alias("lot_end"), F.max("ship_end").alias("ship_end"))
    down = Window.partitionBy(*KD).orderBy(F.col("pos").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy(*KD).orderBy("pos")
    seg = pts.select(
        *KD,
        F.last("lot_end", ignorenulls=True).over(down).alias("lot_id"),
        F.last("ship_end", ignorenulls=True).over(down).alias("ship_id"),
        (F.col("pos") - F.coalesce(F.lag("pos").over(up), F.lit(0).cast(DEC))).cast(DEC).alias("len"),
    )
    alloc = (
        seg.where(F.col("ship_id").isNotNull() & F.col("lot_id").isNotNull())
        .groupBy(*KD, "lot_id", "ship_id").agg(F.sum("len").alias("mass"))
        .where(F.col("mass") > F.lit(TOL))
        .select(*KD, "lot_id", "ship_id", F.col("mass").cast("double").alias("mass_kg"))
    )
    served_total = f.groupBy(*KD).agg(F.max("E").alias("E_total"))
    lots = f.where(is_lot).select(*KD, F.col("id").alias("lot_id"), "S", "amount")
    rem = (
        lots.join(served_total, KD)
        .select(*KD, "lot_id",
                (F.col("S") - F.greatest((F.col("S") - F.col("amount")).cast(DEC), F.col("E_total"))).cast(DEC).alias("rem"))
        .where(F.col("rem") > F.lit(TOL))
        .select(*KD, "lot_id", F.col("rem").cast("double").alias("remaining_kg"))
    )
    return alloc, rem


def movement_flows(mv: DataFrame, lot_id: str = "movement_id") -> DataFrame:
    """Flows for ``fifo_allocate`` from a movement log: intakes are lots, the rest shipment requests."""
    intake = F.col("delta_kg") > 0
    return mv.select(
        *KD, F.lit(1).alias("grp"), F.col("ts").alias("seq_ts"), F.col("movement_id").alias("seq_id"),
        F.when(intake, F.lit("lot")).otherwise(F.lit("ship")).alias("kind"),
        F.when(intake, F.col(lot_id)).otherwise(F.col("movement_id")).alias("id"),
        F.abs(F.col("delta_kg")).cast(DEC).alias("amount"),
    )


def fifo_dispatch(movements: DataFrame) -> DataFrame:
    """One row per shipment and lot touched, each day starting with no open lots."""
    mv = movement_log(movements)
    alloc, _ = fifo_allocate(movement_flows(mv))
    ships = mv.select(*KEY, F.col("movement_id").alias("ship_id"), "ts")
    return alloc.join(ships, [*KEY, "ship_id"]).select(
        *KEY, F.col("ship_id").alias("shipment_id"), "lot_id", "ts", "mass_kg")


def last_days(mv: DataFrame) -> DataFrame:
    """Each key's last calendar day with movements."""
    return mv.groupBy(*KEY).agg(F.max("day").alias("last_day"))


def end_of_day_clear(movements: DataFrame) -> DataFrame:
    """Lots still open after the day's movements, cleared at 23:59, except on each key's last day."""
    mv = movement_log(movements)
    _, rem = fifo_allocate(movement_flows(mv))
    return (
        rem.join(last_days(mv), KEY)
        .where(F.col("day") < F.col("last_day"))
        .select(*KEY, "lot_id", day_end("day").alias("ts"), F.col("remaining_kg").alias("mass_kg"))
    )


# --------------------------------------------------------------------------- ledger state and lot lifecycle

def _ntz(text: Column) -> Column:
    """ISO text to timestamp_ntz; 'NaT', empty or malformed text gives NULL."""
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    return F.when(iso, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def parse_state(ledger_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per key: next_start, next_batch_id; per carried lot: its facts) from the JSON state."""
    st = ledger_state.distinct().select(*KEY, F.from_json("state_json", STATE_JSON).alias("s"))
    keys = st.select(*KEY, _ntz(F.col("s.next_start")).alias("next_start"),
                     F.col("s.next_batch_id").alias("next_batch_id"))
    lots = st.select(*KEY, F.explode("s.active_batches").alias("b")).select(
        *KEY,
        F.col("b.batch_id").alias("batch_id"),
        _ntz(F.col("b.arrival_ts")).alias("arrival_ts"),
        F.nanvl("b.mass_kg_initial", F.lit(None).cast("double")).alias("mass_kg_initial"),
        F.nanvl("b.mass_kg_remaining", F.lit(None).cast("double")).alias("mass_kg_remaining"),
        F.col("b.quality_grade").alias("quality_grade"),
        F.nanvl("b.tunnel_exit_temp_c", F.lit(None).cast("double")).alias("tunnel_exit_temp_c"),
        _ntz(F.col("b.first_dispatch_ts")).alias("first_dispatch_ts"),
    )
    return keys, lots


LOT = [*KEY, "batch_id"]


def drained(mass: Column) -> Column:
    """Whether a lot's remainder counts as nothing, at the ledger's nine decimals."""
    return F.round(mass, 9) <= TOL


def lot_book(events: DataFrame, state_lots: DataFrame) -> DataFrame:
    """Per lot in the event log or the carried state: facts, movements and whether it is closed.

    Facts come from the lot's arrival event, else from the carried state.
    ``start_kg`` is the arrival mass or the carried remainder; dispatches
    reduce it, ``dispatch_eod`` closes the lot without reducing it.  A lot
    closes on ``dispatch_eod`` or when a dispatch leaves at most 1e-9 kg.
    """
    ev = events.distinct()
    et = F.col("event_type")
    arrivals = ev.where(et == "arrival").groupBy(*LOT).agg(
        F.min_by(F.struct("timestamp", "mass_kg", "quality_grade", "tunnel_exit_temp_c"), "timestamp").alias("a"))
    moves = ev.groupBy(*LOT).agg(
        F.coalesce(F.sum(F.when(et == "dispatch", F.col("mass_kg"))), F.lit(0.0)).alias("dispatched_kg"),
        F.coalesce(F.sum(F.when(et == "dispatch_eod", F.col("mass_kg"))), F.lit(0.0)).alias("cleared_kg"),
        F.count(F.when(et == "dispatch", 1)).alias("n_dispatch"),
        F.min(F.when(et == "dispatch_eod", F.col("timestamp"))).alias("eod_ts"),
        F.min(F.when(et.isin("dispatch", "dispatch_eod"), F.col("timestamp"))).alias("first_event_ts"),
        F.max(F.when(et == "arrival", F.lit(1)).otherwise(F.lit(0))).alias("_has_arrival"),
    )
    carried = state_lots.groupBy(*LOT).agg(
        F.first(F.struct("arrival_ts", "mass_kg_initial", "mass_kg_remaining", "quality_grade",
                         "tunnel_exit_temp_c", "first_dispatch_ts")).alias("c"))
    book = moves.join(arrivals, LOT, "left").join(carried, LOT, "full_outer")
    has_a = F.col("a").isNotNull()
    book = book.select(
        *LOT,
        F.when(has_a, F.col("a.timestamp")).otherwise(F.col("c.arrival_ts")).alias("arrival_ts"),
        F.when(has_a, F.col("a.mass_kg")).otherwise(F.col("c.mass_kg_initial")).alias("mass_kg_initial"),
        F.when(has_a, F.col("a.mass_kg")).otherwise(F.col("c.mass_kg_remaining")).alias("start_kg"),
        F.when(has_a, F.col("a.quality_grade")).otherwise(F.col("c.quality_grade")).alias("quality_grade"),
        F.when(has_a, F.col("a.tunnel_exit_temp_c")).otherwise(F.col("c.tunnel_exit_temp_c")).alias("tunnel_exit_temp_c"),
        (has_a | F.col("c").isNotNull()).alias("has_facts"),
        F.col("c.first_dispatch_ts").alias("state_first_dispatch_ts"),
        F.coalesce("dispatched_kg", F.lit(0.0)).alias("dispatched_kg"),
        F.coalesce("cleared_kg", F.lit(0.0)).alias("cleared_kg"),
        F.coalesce("n_dispatch", F.lit(0)).alias("n_dispatch"),
        "eod_ts", "first_event_ts",
    )
    book = book.withColumn("remaining_kg", F.col("start_kg") - F.col("dispatched_kg"))
    # Time of the dispatch that emptied the lot: first dispatch time at which the running total reaches the start.
    disp = ev.where(et == "dispatch").groupBy(*LOT, "timestamp").agg(F.sum("mass_kg").alias("m"))
    wl = Window.partitionBy(*LOT).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    emptied = (
        disp.join(book.select(*LOT, "start_kg"), LOT)
        .withColumn("cum", F.sum("m").over(wl))
        .where(drained(F.col("start_kg") - F.col("cum")))
        .groupBy(*LOT).agg(F.min("timestamp").alias("emptied_ts"))
    )
    book = book.join(emptied, LOT, "left")
    closed = F.col("eod_ts").isNotNull() | ((F.col("n_dispatch") > 0) & drained(F.col("remaining_kg")))
    return book.withColumn("closed", F.coalesce(closed, F.lit(False)))


def lot_lifecycle(book: DataFrame) -> DataFrame:
    """One row per closed lot with facts, in the batches layout."""
    return book.where(F.col("closed") & F.col("has_facts")).select(
        "plant_id", "batch_id", "fruit_type", "arrival_ts", "mass_kg_initial",
        F.col("remaining_kg").alias("mass_kg_remaining"), "tunnel_exit_temp_c", "quality_grade",
        F.least("first_event_ts", "state_first_dispatch_ts").alias("first_dispatch_ts"),
        F.coalesce("eod_ts", "emptied_ts").alias("final_dispatch_ts"),
    )


OPEN_LOT_FIELDS = ["batch_id", "arrival_ts", "mass_kg_initial", "mass_kg_remaining", "quality_grade",
                   "tunnel_exit_temp_c", "first_dispatch_ts"]


def open_lots(book: DataFrame) -> DataFrame:
    """Lots with facts that are still open, with their remainder."""
    return book.where(~F.col("closed") & F.col("has_facts")).select(
        *KEY, "batch_id", "arrival_ts", "mass_kg_initial", F.col("remaining_kg").alias("mass_kg_remaining"),
        "quality_grade", "tunnel_exit_temp_c",
        F.least("first_event_ts", "state_first_dispatch_ts").alias("first_dispatch_ts"),
    )


def _iso(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("NaT"))


def state_snapshot(keys: DataFrame, open_lot_rows: DataFrame, next_start: str) -> DataFrame:
    """Carried state per key: open lots in batch order, next lot number, next start and the JSON form.

    ``keys``: key and ``next_batch_id``.  The JSON writes missing times as
    'NaT' and reads back with ``parse_state``.
    """
    grouped = open_lot_rows.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(*OPEN_LOT_FIELDS))).alias("active_batches"),
        F.sum("mass_kg_remaining").alias("open_mass_kg"),
    )
    empty = F.array().cast("array<struct<batch_id:bigint,arrival_ts:timestamp_ntz,mass_kg_initial:double,"
                           "mass_kg_remaining:double,quality_grade:string,tunnel_exit_temp_c:double,"
                           "first_dispatch_ts:timestamp_ntz>>")
    snap = keys.join(grouped, KEY, "left").select(
        *KEY,
        F.lit(next_start).cast("timestamp_ntz").alias("next_start"),
        "next_batch_id",
        F.coalesce("active_batches", empty).alias("active_batches"),
        F.coalesce("open_mass_kg", F.lit(0.0)).alias("open_mass_kg"),
    )
    lots_json = F.transform("active_batches", lambda b: F.struct(
        b["batch_id"].alias("batch_id"), F.col("plant_id").alias("plant_id"), F.col("fruit_type").alias("fruit_type"),
        _iso(b["arrival_ts"]).alias("arrival_ts"), b["mass_kg_initial"].alias("mass_kg_initial"),
        b["mass_kg_remaining"].alias("mass_kg_remaining"), b["tunnel_exit_temp_c"].alias("tunnel_exit_temp_c"),
        b["quality_grade"].alias("quality_grade"), _iso(b["first_dispatch_ts"]).alias("first_dispatch_ts"),
        F.lit("NaT").alias("final_dispatch_ts"),
    ))
    return snap.withColumn("state_json", F.to_json(F.struct(
        _iso(F.col("next_start")).alias("next_start"), F.col("next_batch_id"), lots_json.alias("active_batches"))))


def next_ids(state_keys: DataFrame, events: DataFrame) -> DataFrame:
    """Per key in the state or the log: the larger of the state's next id and 1 + the largest logged id."""
    logged = events.groupBy(*KEY).agg((F.max("batch_id") + 1).alias("_from_log"))
    st = state_keys.groupBy(*KEY).agg(F.max("next_batch_id").alias("_from_state"))
    return st.join(logged, KEY, "full_outer").select(
        *KEY, F.coalesce(F.greatest("_from_state", "_from_log"), F.lit(1)).cast("bigint").alias("next_batch_id"))


# --------------------------------------------------------------------------- lot numbering and the month ledger

def number_intakes(mv: DataFrame, first_ids: DataFrame) -> DataFrame:
    """Give each intake the next consecutive lot number of its key, in ts then movement_id order.

    Numbers come from per-day counts turned into per-day offsets with a
    window over a key's days, plus a row number within the day, so no task
    ever holds a key's whole history.
    """
    intakes = mv.where(F.col("delta_kg") > 0)
    counts = intakes.groupBy(*KD).agg(F.count(F.lit(1)).alias("_n"))
    wd = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*KD, F.coalesce(F.sum("_n").over(wd), F.lit(0)).alias("_off"))
    rn = F.row_number().over(Window.partitionBy(*KD).orderBy("ts", "movement_id"))
    return (
        intakes.withColumn("_rn", rn)
        .join(offsets, KD)
        .join(first_ids, KEY, "left")
        .withColumn("batch_id", (F.coalesce("next_batch_id", F.lit(1)) + F.col("_off") + F.col("_rn") - 1).cast("bigint"))
        .drop("_rn", "_off", "next_batch_id")
    )


def arrival_events(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "plant_id", F.col("ts").alias("timestamp"), F.lit("arrival").alias("event_type"), "batch_id",
        F.col("delta_kg").alias("mass_kg"), "fruit_type", "quality_grade", "tunnel_exit_temp_c", "movement_id")


def run_ledger(mv: DataFrame, first_ids: DataFrame, carried: DataFrame, month_start: str, month_end: str,
               materialize=lambda df: df):
    """Run the ledger over one month of movements with carried lots.

    Carried lots (key, batch_id, mass_kg_remaining and facts) enter the
    queue first, in batch order, on the month's first day.  Each day ends
    with a ``dispatch_eod`` of every open lot at 23:59, except the month's
    last day, whose open lots carry over.  Returns (events, closing open
    lots, next ids per key).  ``materialize`` is applied to the numbered
    intakes and the allocation, which all three results share.
    """
    numbered = materialize(number_intakes(mv, first_ids))
    first_day = F.lit(month_start).cast("date")
    carried_flows = carried.select(
        *KEY, first_day.alias("day"), F.lit(0).alias("grp"), F.to_timestamp_ntz(first_day).alias("seq_ts"),
        F.col("batch_id").alias("seq_id"), F.lit("lot").alias("kind"), F.col("batch_id").alias("id"),
        F.col("mass_kg_remaining").cast(DEC).alias("amount"))
    intake_flows = numbered.select(
        *KD, F.lit(1).alias("grp"), F.col("ts").alias("seq_ts"), F.col("movement_id").alias("seq_id"),
        F.lit("lot").alias("kind"), F.col("batch_id").alias("id"), F.col("delta_kg").cast(DEC).alias("amount"))
    ship_flows = mv.where(F.col("delta_kg") <= 0).select(
        *KD, F.lit(1).alias("grp"), F.col("ts").alias("seq_ts"), F.col("movement_id").alias("seq_id"),
        F.lit("ship").alias("kind"), F.col("movement_id").alias("id"), (-F.col("delta_kg")).cast(DEC).alias("amount"))
    alloc, rem = fifo_allocate(carried_flows.unionByName(intake_flows).unionByName(ship_flows), materialize)
    facts = carried.select(*KEY, "batch_id", "arrival_ts", "mass_kg_initial", "quality_grade", "tunnel_exit_temp_c",
                           "first_dispatch_ts").unionByName(numbered.select(
        *KEY, "batch_id", F.col("ts").alias("arrival_ts"), F.col("delta_kg").alias("mass_kg_initial"),
        "quality_grade", "tunnel_exit_temp_c", F.lit(None).cast("timestamp_ntz").alias("first_dispatch_ts")))
    lot_attr = facts.select(*KEY, F.col("batch_id").alias("lot_id"), "quality_grade", "tunnel_exit_temp_c")
    ships = mv.select(*KEY, F.col("movement_id").alias("ship_id"), "ts")
    dispatches = alloc.join(ships, [*KEY, "ship_id"]).join(lot_attr, [*KEY, "lot_id"], "left").select(
        "plant_id", F.col("ts").alias("timestamp"), F.lit("dispatch").alias("event_type"),
        F.col("lot_id").alias("batch_id"), "mass_kg", "fruit_type", "quality_grade", "tunnel_exit_temp_c")
    last = F.lit(month_end).cast("date")
    eod = rem.where(F.col("day") < last).join(lot_attr, [*KEY, "lot_id"], "left").select(
        "plant_id", day_end("day").alias("timestamp"), F.lit("dispatch_eod").alias("event_type"),
        F.col("lot_id").alias("batch_id"), F.col("remaining_kg").alias("mass_kg"), "fruit_type", "quality_grade",
        "tunnel_exit_temp_c")
    events = arrival_events(numbered).drop("movement_id").unionByName(dispatches).unionByName(eod)
    first_disp = alloc.join(ships, [*KEY, "ship_id"]).groupBy(*KEY, F.col("lot_id").alias("batch_id")).agg(
        F.min("ts").alias("_first"))
    closing = (
        rem.where(F.col("day") == last)
        .select(*KEY, F.col("lot_id").alias("batch_id"), F.col("remaining_kg").alias("mass_kg_remaining"))
        .join(facts, [*KEY, "batch_id"], "left")
        .join(first_disp, [*KEY, "batch_id"], "left")
        .select(*KEY, "batch_id", "arrival_ts", "mass_kg_initial", "mass_kg_remaining", "quality_grade",
                "tunnel_exit_temp_c", F.least("first_dispatch_ts", "_first").alias("first_dispatch_ts"))
    )
    used = numbered.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_used"))
    nxt = first_ids.join(used, KEY, "full_outer").select(
        *KEY, (F.coalesce("next_batch_id", F.lit(1)) + F.coalesce("_used", F.lit(0))).cast("bigint").alias("next_batch_id"))
    return events.select(*LOT_EVENTS.fieldNames()), closing, nxt


# --------------------------------------------------------------------------- stock folds

FOLD_CHUNK = 256  # movements whose states are gathered before they join the day's


def _day_fold(mv: DataFrame, init: Column, step, fields: list[str]) -> DataFrame:
    """Fold each key-day's movements in order with ``step(acc, x) -> acc``; one output row per movement.

    The day's movements are one sorted array per key and day.  The fold goes
    through it in chunks: a growing list of states is copied with every state
    added, so only a chunk's list grows by single states.
    """
    rec = F.struct(F.col("ts"), F.col("movement_id"), *[F.col(c) for c in fields])
    days = mv.groupBy(*KD).agg(F.sort_array(F.collect_list(rec)).alias("xs"))
    states = f"array<{init_type(init, days)}>"
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size("xs") - 1) / FOLD_CHUNK).cast("int")), lambda k: F.slice("xs", k * FOLD_CHUNK + 1, FOLD_CHUNK))

    def add(acc, x):
        nxt = step(acc["s"], x)
        row = F.struct(x["movement_id"].alias("movement_id"), x["ts"].alias("ts"), nxt.alias("st"))
        return F.struct(nxt.alias("s"), F.concat(acc["out"], F.array(row)).alias("out"))

    def add_chunk(acc, chunk):
        done = F.aggregate(chunk, F.struct(acc["s"].alias("s"), F.array().cast(states).alias("out")), add)
        return F.struct(done["s"].alias("s"), F.concat(acc["out"], F.array(done["out"])).alias("out"))

    start = F.struct(init.alias("s"), F.array().cast(f"array<{states}>").alias("out"))
    return days.select(*KD, F.inline(F.flatten(F.aggregate(chunks, start, add_chunk)["out"])))


def init_type(init: Column, df: DataFrame) -> str:
    t = df.select(init.alias("s")).schema["s"].dataType.simpleString()
    return f"struct<movement_id:bigint,ts:timestamp_ntz,st:{t}>"


def stock_balance(movements: DataFrame, facilities: DataFrame, default_capacity: float = 100000.0,
                  default_min_shipment: float = 5000.0) -> DataFrame:
    """Stock after each requested movement; each day starts empty.

    Intakes are cut to the free capacity.  A shipment needs stock above the
    minimum and is cut to the stock; it goes out only if that amount is above
    the minimum or empties the store.
    """
    mv = movement_log(movements)
    lim = facilities.select("plant_id", "capacity_kg", "min_shipment_kg").distinct()
    mv = mv.join(lim, "plant_id", "left").withColumns({
        "cap": F.coalesce("capacity_kg", F.lit(default_capacity)),
        "mins": F.coalesce("min_shipment_kg", F.lit(default_min_shipment)),
    })

    def step(s, x):
        stock = s["stock"]
        d = x["delta_kg"]
        intake = F.when(stock >= x["cap"], F.lit(0.0)).otherwise(F.least(d, x["cap"] - stock))
        r = -d
        m = F.least(r, stock)
        ship = F.when(stock <= x["mins"], F.lit(0.0)).when((m > x["mins"]) | (m == stock), -m).otherwise(F.lit(0.0))
        applied = F.when(d > 0, intake).otherwise(ship)
        return F.struct((stock + applied).alias("stock"), applied.alias("applied"))

    init = F.struct(F.lit(0.0).alias("stock"), F.lit(0.0).alias("applied"))
    out = _day_fold(mv, init, step, ["delta_kg", "cap", "mins"])
    return out.select(*KEY, "movement_id", "ts", F.col("st.applied").alias("applied_kg"),
                      F.col("st.stock").alias("stock_after_kg"))


def intake_temperature_blend(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Mass and mass-weighted temperature of the stock after each movement; each day starts empty."""
    mv = movement_log(movements)
    prod = products.select("fruit_type", F.col("tunnel_exit_temp_c").alias("_default_t"))
    mv = mv.join(fruit_dim(prod), "fruit_type", "left").withColumn(
        "t_in", F.coalesce("tunnel_exit_temp_c", "_default_t"))

    def step(s, x):
        m, t = s["m"], s["t"]
        d = x["delta_kg"]
        blended = F.when(x["t_in"].isNull(), t).when(m == 0, x["t_in"]).otherwise(
            (m * t + d * x["t_in"]) / (m + d))
        new_m = F.when(d > 0, m + d).otherwise(F.greatest(F.lit(0.0), m + d))
        new_t = F.when(d > 0, blended).otherwise(t)
        return F.struct(new_m.alias("m"), new_t.alias("t"))

    init = F.struct(F.lit(0.0).alias("m"), F.lit(None).cast("double").alias("t"))
    out = _day_fold(mv, init, step, ["delta_kg", "t_in"])
    return out.select(*KEY, "movement_id", "ts", F.col("st.m").alias("stock_kg"), F.col("st.t").alias("stock_temp_c"))


# --------------------------------------------------------------------------- grades

# Probability of each quality grade for lots that arrive without one, in grade order.
GRADE_WEIGHTS = [("A", 0.7), ("B", 0.2), ("C", 0.1)]


def assign_grade(intakes: DataFrame, seed: int = 7, weights=None) -> DataFrame:
    """Keep present grades; draw missing ones by weight from a hash of (seed, movement_id)."""
    weights = weights or GRADE_WEIGHTS
    u = hash_uniform(seed, "movement_id")
    drawn = None
    cum = 0.0
    for g, p in weights:
        cum += p
        drawn = F.when(u < cum, F.lit(g)) if drawn is None else drawn.when(u < cum, F.lit(g))
    drawn = drawn.otherwise(F.lit(weights[-1][0]))
    missing = F.col("quality_grade").isNull()
    return intakes.select(
        *KEY, "movement_id",
        F.when(missing, drawn).otherwise(F.col("quality_grade")).alias("quality_grade"),
        missing.alias("assigned"),
    )
