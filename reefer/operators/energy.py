"""Energy models: hourly telemetry, evaporator hours, daily energy and the energy mart.

Rooms of one plant and fruit pool into one series.  Every aggregate is a
plain grouped aggregate, so Spark combines partial aggregates map-side and
only one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefer.functions.columns import hour_start, month_start, safe_div

KEY = ["plant_id", "fruit_type"]

# Minimum evaporator power (kW) and maximum COP of an hour the mart trusts.
MIN_POWER_KW = 0.01
MAX_COP = 2.5


def _sensible_kw():
    return F.lit(1006.0) * F.col("m_dot_evap_air_kg_s") * (F.col("t_evap_in_air") - F.col("t_evap_out_air")) / 1000.0


def telemetry_hourly(staged: DataFrame, cadence_s: int = 10) -> DataFrame:
    """Per plant, fruit and clock hour: mean climate, energy and duty cycles.

    Energy is the sum of power times the nominal cadence, so gaps in the
    logging lower it (readings are assumed ``cadence_s`` apart).
    """
    per_hour = 3600.0 / cadence_s
    return (
        staged.groupBy(*KEY, hour_start("datetime").alias("hour_start"))
        .agg(
            F.avg("t_room").alias("avg_t_room"),
            F.avg("t_pulp").alias("avg_t_pulp"),
            F.avg("rh_room").alias("avg_rh_room"),
            F.avg("co2_ppm").alias("avg_co2_ppm"),
            F.avg("o2_pct").alias("avg_o2_pct"),
            F.sum(F.col("w_compressor_kw") / per_hour).alias("compressor_energy_kwh"),
            F.avg("cooling_call").alias("one_hour_duty_cycle_cooling"),
            F.avg("humidifier_call").alias("one_hour_duty_cycle_humidifier"),
        )
    )


def room_hourly(staged: DataFrame, cadence_s: int = 10) -> DataFrame:
    """Per plant, room and clock hour: readings, mean climate, energy and duty cycles.

    The same measures as ``telemetry_hourly`` without pooling the rooms of a
    plant and fruit, so one room that runs warm or never stops cooling shows.
    """
    per_hour = 3600.0 / cadence_s
    return (
        staged.groupBy("plant_id", "room_id", hour_start("datetime").alias("hour_start"))
        .agg(
            F.min("fruit_type").alias("fruit_type"),
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("t_room").alias("avg_t_room"),
            F.avg("t_pulp").alias("avg_t_pulp"),
            F.avg("rh_room").alias("avg_rh_room"),
            F.sum(F.col("w_compressor_kw") / per_hour).alias("compressor_energy_kwh"),
            F.avg("cooling_call").alias("one_hour_duty_cycle_cooling"),
            F.avg("humidifier_call").alias("one_hour_duty_cycle_humidifier"),
        )
    )


def evaporator_hourly(staged: DataFrame) -> DataFrame:
    """Per plant, fruit and hour with cooling: mean sensible load, mean power and their ratio."""
    return (
        staged.where(F.col("cooling_call") == 1)
        .groupBy(*KEY, hour_start("datetime").alias("hour_start"))
        .agg(F.avg(_sensible_kw()).alias("q_sensible_kw"), F.avg("w_compressor_kw").alias("w_compressor_kw"))
        .withColumn("cop", safe_div("q_sensible_kw", "w_compressor_kw"))
    )


def hourly_with_evaporator(staged: DataFrame, cadence_s: int = 10) -> DataFrame:
    """Hourly telemetry and evaporator hours from one scan and one aggregate.

    The evaporator measures are conditional aggregates over cooling
    readings; ``cooling_readings`` > 0 marks an evaporator hour.
    """
    per_hour = 3600.0 / cadence_s
    cooling = F.col("cooling_call") == 1
    return (
        staged.groupBy(*KEY, hour_start("datetime").alias("hour_start"))
        .agg(
            F.avg("t_room").alias("avg_t_room"),
            F.avg("t_pulp").alias("avg_t_pulp"),
            F.avg("rh_room").alias("avg_rh_room"),
            F.avg("co2_ppm").alias("avg_co2_ppm"),
            F.avg("o2_pct").alias("avg_o2_pct"),
            F.sum(F.col("w_compressor_kw") / per_hour).alias("compressor_energy_kwh"),
            F.avg("cooling_call").alias("one_hour_duty_cycle_cooling"),
            F.avg("humidifier_call").alias("one_hour_duty_cycle_humidifier"),
            F.avg("w_compressor_kw").alias("avg_w_compressor_kw"),
            F.count(F.when(cooling, 1)).alias("cooling_readings"),
            F.avg(F.when(cooling, _sensible_kw())).alias("q_sensible_kw"),
            F.avg(F.when(cooling, F.col("w_compressor_kw"))).alias("w_compressor_kw"),
        )
        .withColumn("cop", safe_div("q_sensible_kw", "w_compressor_kw"))
    )


HOURLY_COLUMNS = [
    "plant_id", "fruit_type", "hour_start", "avg_t_room", "avg_t_pulp", "avg_rh_room", "avg_co2_ppm",
    "avg_o2_pct", "compressor_energy_kwh", "one_hour_duty_cycle_cooling", "one_hour_duty_cycle_humidifier",
]
EVAPORATOR_COLUMNS = ["plant_id", "fruit_type", "hour_start", "q_sensible_kw", "w_compressor_kw", "cop"]


def split_hourly(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hourly telemetry, evaporator hours) from ``hourly_with_evaporator``."""
    hourly = combined.select(*HOURLY_COLUMNS)
    evap = combined.where(F.col("cooling_readings") > 0).select(*EVAPORATOR_COLUMNS)
    return hourly, evap


def energy_daily(hourly: DataFrame) -> DataFrame:
    """Per plant, fruit and day: summed hourly energy and unweighted means of hourly duty cycles."""
    return (
        hourly.groupBy(*KEY, F.to_date("hour_start").alias("date"))
        .agg(
            F.sum("compressor_energy_kwh").alias("daily_compressor_energy_kwh"),
            F.avg("one_hour_duty_cycle_cooling").alias("daily_one_hour_duty_cycle_cooling"),
            F.avg("one_hour_duty_cycle_humidifier").alias("daily_one_hour_duty_cycle_humidifier"),
        )
    )


def qualifying_hours(evap: DataFrame) -> DataFrame:
    """Evaporator hours the mart trusts: power above the floor and COP at most the limit."""
    return evap.where((F.col("w_compressor_kw") > MIN_POWER_KW) & (F.col("cop") <= MAX_COP))


def excluded_hours(evap: DataFrame) -> DataFrame:
    """Evaporator hours the mart leaves out, with the reason."""
    low = F.col("w_compressor_kw").isNull() | (F.col("w_compressor_kw") <= MIN_POWER_KW)
    reason = (
        F.when(low, "low_power")
        .when(F.col("cop") > MAX_COP, "cop_above_limit")
        .when(F.col("cop").isNull(), "cop_null")
    )
    return (
        evap.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("plant_id", "fruit_type", "hour_start", "reason", "q_sensible_kw", "w_compressor_kw", "cop")
    )


def energy_overview(daily: DataFrame, evap: DataFrame) -> DataFrame:
    """The daily energy mart: days with at least one qualifying evaporator hour.

    Qualifying hours are reduced to days before the join, so the join sees
    one row per key and day on both sides.  A negative mean COP reads 0.
    """
    per_day = (
        qualifying_hours(evap)
        .groupBy(*KEY, F.to_date("hour_start").alias("date"))
        .agg(F.avg("cop").alias("mean_cop"), F.avg("q_sensible_kw").alias("daily_avg_q_sensible_kw"))
    )
    return (
        daily.join(per_day, [*KEY, "date"], "inner")
        .select(
            *KEY, "date", "daily_compressor_energy_kwh", "daily_one_hour_duty_cycle_cooling",
            F.when(F.col("mean_cop") < 0, F.lit(0.0)).otherwise(F.col("mean_cop")).alias("daily_avg_sensible_cop"),
            "daily_avg_q_sensible_kw",
        )
    )


def monthly_drift(hours: DataFrame) -> DataFrame:
    """Measured against expected compressor energy per plant, fruit and month, its change, and the plant's rank.

    ``hours`` has ``measured_kw`` and ``expected_kw`` per ``hour_start``;
    hours that lack one of them are left out.  The change is against the
    latest earlier month that has a ratio; rank 1 is the thriftiest plant of
    its fruit and month.
    """
    monthly = hours.where("measured_kw is not null and expected_kw is not null").groupBy(
        "plant_id", "fruit_type", month_start("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("measured_kw").alias("measured_kwh"), F.sum("expected_kw").alias("expected_kwh"))
    rated = monthly.withColumn("power_ratio", safe_div("measured_kwh", "expected_kwh"))
    earlier = Window.partitionBy("plant_id", "fruit_type").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    peers = Window.partitionBy("fruit_type", "month").orderBy(F.col("power_ratio").asc_nulls_last())
    return rated.select(
        "*", (F.col("power_ratio") - F.last("power_ratio", ignorenulls=True).over(earlier)).alias("ratio_change"),
        F.when(F.col("power_ratio").isNotNull(), F.rank().over(peers)).cast("long").alias("rank_in_fruit"))
