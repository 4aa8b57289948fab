"""Close ledger months: carry lots forward, run the month, land its results.

Inputs are the carried state saved at the start of the previous increment,
that increment's event log and the new month's movements.  Outputs: the
month's events appended to the event log (a rerun replaces the month),
its closed lots in the batches layout, and the state per key as JSON for
the next month.
"""

from __future__ import annotations

import datetime
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import ledger
from reefer.session import run_dir
from reefer.sources.sinks import replace_slice


@dataclass(frozen=True)
class MonthLedger:
    events: DataFrame
    closed_lots: DataFrame
    state: DataFrame


def carried_state(ledger_state: DataFrame, lot_events: DataFrame, as_of: str) -> DataFrame:
    """State at ``as_of``: the saved state rolled forward through the logged events."""
    state_keys, state_lots = ledger.parse_state(ledger_state)
    events = lot_events.distinct()
    book = ledger.lot_book(events, state_lots)
    ids = ledger.next_ids(state_keys, events)
    return ledger.state_snapshot(ids, ledger.open_lots(book), as_of)


def stage_tables(spark: SparkSession, root: str):
    """A materializer that lands each DataFrame as a table below ``root`` and reads it back.

    Landing once and reading back cuts lineage at the cost of one
    computation; an eager reliable checkpoint would compute its input twice.
    """
    counter = itertools.count()

    def land(df: DataFrame) -> DataFrame:
        path = f"{root}/_stage-{next(counter):02d}"
        df.write.mode("error").parquet(path)
        return spark.read.parquet(path)

    return land


def month_ledger(ledger_state: DataFrame, lot_events: DataFrame, movements: DataFrame,
                 month_start: str, month_end: str, next_start: str, scratch: str | None = None) -> MonthLedger:
    """Run the month from ``month_start`` to ``month_end`` (dates) after the logged events."""
    snap = carried_state(ledger_state, lot_events, month_start)
    carried = snap.select(*ledger.KEY, F.explode("active_batches").alias("b")).select(*ledger.KEY, "b.*")
    return run_month(snap.select(*ledger.KEY, "next_batch_id"), carried, movements, month_start, month_end, next_start, scratch)


def run_month(first_ids: DataFrame, carried: DataFrame, movements: DataFrame,
              month_start: str, month_end: str, next_start: str, scratch: str | None = None) -> MonthLedger:
    """Run one month from its keys' next lot numbers and open lots.

    Both, the numbered intakes and the allocation are landed once below
    ``scratch`` (default: a fresh folder under the session's shared
    checkpoint folder): the events, closed lots and state all read them, and
    the cut keeps a lost executor from replaying the whole chain.
    """
    spark = movements.sparkSession
    land = stage_tables(spark, scratch or run_dir(spark, "ledger-stages"))
    first_ids = land(first_ids.select(*ledger.KEY, "next_batch_id"))
    carried = land(carried.select(*ledger.KEY, *ledger.OPEN_LOT_FIELDS))
    lo = F.to_timestamp_ntz(F.lit(month_start).cast("date"))
    hi = F.to_timestamp_ntz(F.date_add(F.lit(month_end).cast("date"), 1))
    mv = ledger.movement_log(movements.where((F.col("ts") >= lo) & (F.col("ts") < hi)))
    events, closing, nxt = ledger.run_ledger(mv, first_ids, carried, month_start, month_end, materialize=land)
    closed = ledger.lot_lifecycle(ledger.lot_book(events, carried))
    return MonthLedger(events, closed, ledger.state_snapshot(nxt, closing, next_start))


def land_month(result: MonthLedger, root: str, month_start: str) -> MonthLedger:
    """Land the month's events, closed lots and state as its slices of the tables below ``root``.

    Returns the three tables with all their months; an earlier run of the
    month is replaced, other months stay as they are.
    """
    month = month_start[:7]
    state = result.state.select(*ledger.KEY, F.col("next_start").alias("saved_at"), "state_json")
    return MonthLedger(
        replace_slice(result.events, f"{root}/lot_events", "month", month, ledger.KEY),
        replace_slice(result.closed_lots, f"{root}/batches", "month", month, ledger.KEY),
        replace_slice(state, f"{root}/ledger_state", "month", month, ledger.KEY))


def month_bounds(month_start: str) -> tuple[str, str, str]:
    """First and last day of a month, and the first of the next one."""
    first = datetime.date.fromisoformat(month_start)
    following = (first.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    return str(first), str(following - datetime.timedelta(days=1)), str(following)


def run_months(ledger_state: DataFrame, movements: DataFrame, root: str, months: list[str]) -> MonthLedger:
    """Run ``months`` (their first days, in order) one after the other into the tables below ``root``.

    The first month starts from ``ledger_state``, every later one from the
    state that the month before it saved.
    """
    tables, state = None, ledger_state
    for month_start in months:
        first_ids, carried = ledger.parse_state(state)
        tables = land_month(run_month(first_ids, carried, movements, *month_bounds(month_start)), root, month_start)
        state = tables.state.where(F.col("month") == month_start[:7])
    return tables
