"""Data quality audits of raw telemetry: rule checks with quarantine, and daily pulp-temperature quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.sources.raw import nan_to_null

READING = ["plant_id", "room_id", "datetime"]
MEASURES = ["T_room", "T_pulp", "RH_room", "CO2_ppm", "O2_pct", "W_compressor_kw", "T_evap_in_air",
            "T_evap_out_air", "RH_evap_out", "m_dot_evap_air_kg_s"]

# Physical limits of the checks: air and product temperatures (deg C) and relative humidity (fraction).
TEMP_MIN_C, TEMP_MAX_C = -40.0, 60.0
RH_MIN, RH_MAX = 0.0, 1.0


def _any(conds):
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out


def range_rules():
    """Rule name -> failing condition; NULL never fails."""
    temps = ["T_room", "T_pulp", "T_evap_in_air", "T_evap_out_air"]
    return {
        "temperature_range": _any([(F.col(c) < TEMP_MIN_C) | (F.col(c) > TEMP_MAX_C) for c in temps]),
        "humidity_range": _any([(F.col(c) < RH_MIN) | (F.col(c) > RH_MAX) for c in ["RH_room", "RH_evap_out"]]),
        "negative_value": _any([F.col(c) < 0 for c in ["W_compressor_kw", "CO2_ppm", "O2_pct", "m_dot_evap_air_kg_s"]]),
        "flag_value": _any([~F.col(c).isin(0, 1) for c in ["cooling_call", "humidifier_call"]]),
    }


def check_readings(raw: DataFrame) -> DataFrame:
    """Per distinct reading: its values, the number of landings and the failed rules (array)."""
    r = nan_to_null(raw)
    cols = [c for c in r.columns if c not in READING]
    per = r.groupBy(*READING).agg(F.count(F.lit(1)).alias("landings"),
                                  *[F.first(c).alias(c) for c in cols])
    rules = range_rules()
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()],
                                     F.when(F.col("landings") > 1, F.lit("repeated"))))
    return per.withColumn("failed_rules", failed)


def quarantine(checked: DataFrame) -> DataFrame:
    """One row per reading and failed rule, with the extra landings for repeats."""
    return checked.select(*READING, "landings", F.explode("failed_rules").alias("rule")).select(
        *READING, "rule",
        F.when(F.col("rule") == "repeated", F.col("landings") - 1).otherwise(F.lit(0)).cast("bigint").alias("extra_copies"))


def clean_readings(checked: DataFrame) -> DataFrame:
    """Readings that fail no range rule, once each, in the raw layout."""
    ok = ~F.exists("failed_rules", lambda x: x != "repeated")
    return checked.where(ok).drop("landings", "failed_rules")


def pulp_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of pulp temperature per plant, fruit and day.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so the rank error stays within n/accuracy without sorting any group.
    """
    q = F.percentile_approx("T_pulp", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.where(F.col("T_pulp").isNotNull())
        .groupBy("plant_id", "fruit_type", F.to_date("datetime").alias("date"))
        .agg(F.count("T_pulp").alias("n_readings"), q.alias("q"))
        .select("plant_id", "fruit_type", "date", "n_readings", F.col("q")[0].alias("p05"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )
