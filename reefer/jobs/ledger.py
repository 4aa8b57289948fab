"""Ledger jobs over movements, the lot event log and carried state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.operators import ledger, lots, staging
from reefer.plans.ledger import carried_state, land_month, month_ledger, run_months
from reefer.plans.quality import fill_closed_lots
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.schemas import LOT_EVENTS

# The ledger increment these jobs close: the event log runs through February 2025,
# movements are March 2025's.
LOG_END = "2025-03-01"
MONTH_START, MONTH_END, NEXT_START = "2025-03-01", "2025-03-31", "2025-04-01"
SEASON = ["2025-01-01", "2025-02-01", "2025-03-01"]
LOG_HOURS = ("2025-01-01 00:00:00", "2025-02-28 23:00:00")


def _book(spark: SparkSession, root: str):
    _, state_lots = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    return ledger.lot_book(load(spark, root, "lot_events"), state_lots)


def fifo_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return ledger.fifo_dispatch(load(spark, root, "movements"))


def end_of_day_clear(spark: SparkSession, root: str) -> DataFrame:
    return ledger.end_of_day_clear(load(spark, root, "movements"))


def lot_arrivals(spark: SparkSession, root: str) -> DataFrame:
    state_keys, _ = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    ids = ledger.next_ids(state_keys, load(spark, root, "lot_events"))
    mv = ledger.movement_log(load(spark, root, "movements"))
    return ledger.arrival_events(ledger.number_intakes(mv, ids))


def lot_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return ledger.lot_lifecycle(_book(spark, root))


def open_lot_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return carried_state(raw_scan(spark, root, "ledger_state"), load(spark, root, "lot_events"), LOG_END)


def lot_mass_balance_audit(spark: SparkSession, root: str) -> DataFrame:
    b = _book(spark, root)
    initial = F.when(F.col("has_facts"), F.col("start_kg"))
    open_kg = F.when(F.col("closed"), F.lit(0.0)).otherwise(initial - F.col("dispatched_kg"))
    imbalance = initial - F.col("dispatched_kg") - F.col("cleared_kg") - open_kg
    return b.select(
        *ledger.LOT, initial.alias("initial_kg"), "dispatched_kg", "cleared_kg", open_kg.alias("open_kg"),
        imbalance.alias("imbalance_kg"), (F.abs(imbalance) <= 1e-6).alias("balanced"))


def batch_quality_from_events(spark: SparkSession, root: str) -> DataFrame:
    closed = ledger.lot_lifecycle(_book(spark, root))
    return lots.batch_quality(lots.batch_summary(closed))


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    return ledger.stock_balance(load(spark, root, "movements"), load(spark, root, "facilities"))


def intake_temperature_blend(spark: SparkSession, root: str) -> DataFrame:
    return ledger.intake_temperature_blend(load(spark, root, "movements"), load(spark, root, "products"))


def missing_grade_assign(spark: SparkSession, root: str) -> DataFrame:
    mv = ledger.movement_log(load(spark, root, "movements"))
    return ledger.assign_grade(mv.where(F.col("delta_kg") > 0))


def event_type_labels(spark: SparkSession, root: str) -> DataFrame:
    from reefer.operators.lookups import code_labels, EVENT_LABELS
    return code_labels(load(spark, root, "lot_events"), "event_type", EVENT_LABELS, "event_label")


def chunk_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """The events of fruits no plant logs events for: an empty slice with the full typed schema."""
    events = raw_scan(spark, root, "lot_events")
    absent = load(spark, root, "products").select("fruit_type").join(events.select("fruit_type"), "fruit_type", "left_anti")
    return staging.conform_schema(events.join(absent, "fruit_type", "left_semi"), LOT_EVENTS)


def ledger_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Run March's ledger, land events, closed lots and state; return the month's events."""
    result = month_ledger(raw_scan(spark, root, "ledger_state"), load(spark, root, "lot_events"),
                          load(spark, root, "movements"), MONTH_START, MONTH_END, NEXT_START)
    log = land_month(result, run_dir(spark, "ledger_month_close"), MONTH_START).events
    return log.where(F.col("month") == MONTH_START[:7]).select(*LOT_EVENTS.fieldNames())


def season_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movements of the whole season: rebuilt from the event log as far as it runs, then as recorded."""
    logged = ledger.movements_from_events(load(spark, root, "lot_events")).where(F.col("ts") < LOG_END)
    return logged.unionByName(load(spark, root, "movements").where(F.col("ts") >= LOG_END))


def season_ledger_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Run January to March, each month from the state its predecessor saved; return the one event log."""
    tables = run_months(raw_scan(spark, root, "ledger_state"), season_movements(spark, root),
                        run_dir(spark, "season_ledger"), SEASON)
    return tables.events.select(*LOT_EVENTS.fieldNames())


def closed_lot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Close March, fill the closed-lot table from the whole event log, rebuild the quality mart; return the lots."""
    log = load(spark, root, "lot_events").unionByName(ledger_month_close(spark, root))
    _, state_lots = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    filled = ledger.lot_lifecycle(ledger.lot_book(log, state_lots))
    return fill_closed_lots(load(spark, root, "batches"), filled, run_dir(spark, "closed_lots"))


def lot_cold_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Pulp temperatures logged while each closed lot was in store."""
    closed = closed_lot_backfill(spark, root).where(F.col("final_dispatch_ts").isNotNull())
    return lots.cold_exposure(closed, load(spark, root, "telemetry"), load(spark, root, "products"))


def stock_on_hand_hourly(spark: SparkSession, root: str) -> DataFrame:
    from reefer.operators.stock import hourly_stock
    state_keys, state_lots = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    return hourly_stock(load(spark, root, "lot_events"), state_keys, state_lots, *LOG_HOURS)


def energy_per_tonne_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily compressor energy per tonne held, for days with both telemetry and hourly stock."""
    from reefer.operators import energy
    from reefer.operators.stock import hourly_stock
    daily = energy.energy_daily(energy.telemetry_hourly(staging.stage_telemetry(raw_scan(spark, root, "telemetry"))))
    state_keys, state_lots = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    stock = hourly_stock(load(spark, root, "lot_events"), state_keys, state_lots, *LOG_HOURS)
    per_day = stock.groupBy("plant_id", "fruit_type", F.to_date("hour_start").alias("date")).agg(
        F.avg("stock_kg").alias("avg_stock_kg"))
    j = daily.join(per_day, ["plant_id", "fruit_type", "date"])
    per_t = F.try_divide(F.col("daily_compressor_energy_kwh"),
                         F.when(F.col("avg_stock_kg") != 0, F.col("avg_stock_kg") / 1000.0))
    return j.select("plant_id", "fruit_type", "date", "daily_compressor_energy_kwh", "avg_stock_kg",
                    per_t.alias("kwh_per_tonne"))
