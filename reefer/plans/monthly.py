"""The recurring load of one month into a set of tables that keeps all months.

Weather, telemetry per fruit, lot events, closed lots and ledger state land
as the month's slices; then both marts follow.  The ledger goes on from the
state that the load of the month before saved.  Loading a month again gives
the same tables, and other months' slices stay as they are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.functions.columns import month_start
from reefer.operators import ledger, weather
from reefer.plans.backfill import land_raw_slices
from reefer.plans.energy import EnergyTables, refresh_month
from reefer.plans.ledger import carried_state, land_month, month_bounds, run_month
from reefer.plans.quality import add_closed_lots, fill_closed_lots
from reefer.sources.schemas import BATCHES, LOT_EVENTS
from reefer.sources.sinks import current_version, read_table, replace_slice


def state_before(tables: dict[str, DataFrame], root: str, month: str) -> DataFrame:
    """The ledger state that ``month`` starts from.

    It is the one that the load of the month before saved.  Without such a
    load it is ``ledger_state``, rolled forward through the events logged
    before the month.
    """
    spark = tables["ledger_state"].sparkSession
    if current_version(spark, f"{root}/ledger_state"):
        before = str(datetime.date.fromisoformat(month) - datetime.timedelta(days=1))[:7]
        saved = read_table(spark, f"{root}/ledger_state").where(F.col("month") == before)
        if not saved.isEmpty():
            return saved
    return carried_state(tables["ledger_state"], logged_before(tables, month), month)


def logged_before(tables: dict[str, DataFrame], month: str) -> DataFrame:
    spark = tables["ledger_state"].sparkSession
    return tables.get("lot_events", spark.createDataFrame([], LOT_EVENTS)).where(F.col("timestamp") < F.lit(month).cast("timestamp_ntz"))


def load_month(tables: dict[str, DataFrame], root: str, month: str) -> None:
    """Load the month that begins on ``month`` from the raw ``tables`` into those below ``root``.

    ``tables`` has ``telemetry``, ``satellite``, ``weather_payloads``,
    ``movements`` and ``ledger_state``; ``lot_events`` and ``batches``, the
    history before the first load, can be left out.  A month without rows in
    some of them loads what there is.
    """
    spark, name = tables["telemetry"].sparkSession, month[:7]
    inside = lambda df, ts: df.where(month_start(ts) == F.lit(month).cast("date"))

    revisions = weather.latest_revision(inside(weather.payload_rows(tables["weather_payloads"]), "datetime"))
    hours = weather.merge_revisions(weather.as_weather_table(inside(tables["satellite"], "datetime")), revisions)
    replace_slice(hours, f"{root}/weather", "month", name, ["plant_id", "datetime"])

    readings = inside(tables["telemetry"], "datetime")
    land_raw_slices(readings, f"{root}/raw_telemetry")
    refresh_month(spark, readings, root, month)

    first_ids, open_lots = ledger.parse_state(state_before(tables, root, month))
    closed = land_month(run_month(first_ids, open_lots, tables["movements"], *month_bounds(month)), root, month)
    if current_version(spark, f"{root}/closed_lots") is None:
        _, state_lots = ledger.parse_state(tables["ledger_state"])
        history = ledger.lot_lifecycle(ledger.lot_book(logged_before(tables, month), state_lots))
        fill_closed_lots(tables.get("batches", spark.createDataFrame([], BATCHES)), history, root)
    add_closed_lots(closed.closed_lots.where(F.col("month") == name).drop("month"), root, month)


def load_report(spark: SparkSession, root: str, months: list[str]) -> DataFrame:
    """What the tables below ``root`` hold of each month, per plant and dataset.

    ``row_count``, ``first_ts``, ``last_ts`` and ``control_total``, the sum
    of one measure, to which NULL and NaN add nothing.
    """
    dates = [datetime.date.fromisoformat(m) for m in months]
    text_month = F.to_date(F.concat("month", F.lit("-01")))
    state = read_table(spark, f"{root}/ledger_state").withColumn("month", text_month).where(F.col("month").isin(dates))
    # One state for each key and month; its open lots are summed inside the row.
    opened = F.from_json("state_json", "next_start string, active_batches array<struct<mass_kg_remaining:double>>")
    state = state.withColumn("s", opened).select(
        "month", "plant_id", F.col("s.next_start").cast("timestamp_ntz").alias("next_start"),
        F.aggregate("s.active_batches", F.lit(0.0), lambda total, b: total + F.coalesce(b["mass_kg_remaining"], F.lit(0.0))).alias("open_kg"))
    day_month = F.trunc("day", "month")
    datasets = [
        ("satellite", read_table(spark, f"{root}/weather").withColumn("month", text_month), "datetime", "T2M"),
        ("telemetry", read_table(spark, EnergyTables(root).staged).withColumn("month", day_month), "datetime", "w_compressor_kw"),
        ("events", read_table(spark, f"{root}/lot_events").withColumn("month", text_month), "timestamp", "mass_kg"),
        ("batches", read_table(spark, f"{root}/closed_lots"), "final_dispatch_ts", "mass_kg_initial"),
        ("state", state, "next_start", "open_kg"),
    ]
    report = None
    for dataset, df, ts, measure in datasets:
        part = df.where(F.col("month").isin(dates)).groupBy("month", "plant_id").agg(
            F.lit(dataset).alias("dataset"), F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
            F.coalesce(F.sum(F.nanvl(measure, F.lit(None).cast("double"))), F.lit(0.0)).alias("control_total"))
        report = part if report is None else report.unionByName(part)
    return report
