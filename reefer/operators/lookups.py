"""Dimension lookups: code labels, parameter attachment, elevation cache,
pending month slices, seasonal traffic expectation and site keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.functions.sitekey import decode_site, encode_site
from reefer.operators.dims import fruit_dim

KEY = ["plant_id", "fruit_type"]

# Readable label of each lot event code.
EVENT_LABELS = {"arrival": "Intake", "dispatch": "Shipment", "dispatch_eod": "End-of-day clearance"}

# Defaults for plants without a value: rated cooling capacity (W), store capacity (kg),
# smallest shipment (kg).
DEFAULT_RATED_COOLING_W = 22000.0
DEFAULT_CAPACITY_KG = 100000.0
DEFAULT_MIN_SHIPMENT_KG = 5000.0


def code_labels(df: DataFrame, code_col: str, mapping: dict[str, str], out_col: str) -> DataFrame:
    """Add ``out_col``: the label of ``code_col`` under ``mapping``, NULL for other codes and NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return df.withColumn(out_col, F.try_element_at(F.create_map(*pairs), F.col(code_col)))


def attach_params(keys: DataFrame, facilities: DataFrame, products: DataFrame) -> DataFrame:
    """Facility and product parameters per (plant, fruit); keys without a match keep NULLs."""
    fac = facilities.select(
        "plant_id",
        (F.col("room_length_m") * F.col("room_width_m") * F.col("room_height_m")).alias("room_volume_m3"),
        "rated_cooling_w", "capacity_kg")
    prod = products.select("fruit_type", "setpoint_c", "target_rh", "cp_fruit_j_kg_k", "k_p", "t_coil_ref_c",
                           "tunnel_exit_temp_c")
    return keys.join(fac, "plant_id", "left").join(fruit_dim(prod), "fruit_type", "left").select(
        *KEY, "room_volume_m3", "rated_cooling_w", "capacity_kg", "setpoint_c", "target_rh", "cp_fruit_j_kg_k",
        "k_p", "t_coil_ref_c", "tunnel_exit_temp_c")


def elevation_lookup(sites: DataFrame, cache: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per plant: rounded coordinates, cached elevation, hit flag; distinct uncached coordinates)."""
    s = sites.select("plant_id", F.bround("latitude", 4).alias("latitude"), F.bround("longitude", 4).alias("longitude"))
    c = cache.groupBy(F.bround("latitude", 4).alias("latitude"), F.bround("longitude", 4).alias("longitude")).agg(
        F.max("elevation_m").alias("elevation_m"), F.lit(True).alias("cached"))
    found = s.join(c, ["latitude", "longitude"], "left").select(
        "plant_id", "latitude", "longitude", "elevation_m", F.coalesce("cached", F.lit(False)).alias("cached"))
    misses = found.where(~F.col("cached")).select("latitude", "longitude").distinct()
    return found, misses


def pending_months(landed: DataFrame, products: DataFrame, start: str, end: str) -> DataFrame:
    """Fruit-month slices of [start, end] without any landed telemetry of that exact fruit."""
    months = products.select("fruit_type").distinct().select(
        "fruit_type",
        F.explode(F.sequence(F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    have = landed.select("fruit_type", F.trunc(F.to_date("datetime"), "month").alias("month_start")).distinct()
    return months.join(have, ["fruit_type", "month_start"], "left_anti").select(
        "fruit_type", "month_start", F.last_day("month_start").alias("month_end"))


# Linear year trend offered instead of the year weights: 1 + 8 % a year from 2023, at least 0.1.
TREND_BASE_YEAR, TREND_PER_YEAR, TREND_FLOOR = 2023, 0.08, 0.1


def seasonal_expectation(movements: DataFrame, products: DataFrame, trend: bool = False) -> DataFrame:
    """Observed hourly intakes and shipment requests beside the seasonal expectation.

    Expectation = hour-of-day rate x month weight x year weight; a year
    missing from the weights takes the weight of the latest year listed.
    With ``trend`` the year weight is the linear trend instead.
    """
    mv = movements.distinct().withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")})
    obs = mv.groupBy(*KEY, "date", "hour").agg(
        F.count(F.when(F.col("delta_kg") > 0, 1)).alias("observed_arrivals"),
        F.count(F.when(F.col("delta_kg") < 0, 1)).alias("observed_shipments"))
    grid = mv.select(*KEY, "date").distinct().select(*KEY, "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    p = products
    year = F.year("date")
    yw = F.coalesce(F.try_element_at(F.col("yearly_weight"), year),
                    F.try_element_at(F.col("yearly_weight"), F.array_max(F.map_keys("yearly_weight"))))
    if trend:
        yw = F.greatest(F.lit(1.0) + F.lit(TREND_PER_YEAR) * (year - TREND_BASE_YEAR), F.lit(TREND_FLOOR))
    weight = F.try_element_at(F.col("monthly_weight"), F.month("date")) * yw
    return (
        grid.join(obs, [*KEY, "date", "hour"], "left")
        .join(fruit_dim(p), "fruit_type", "left")
        .select(
            *KEY, "date", "hour",
            F.coalesce("observed_arrivals", F.lit(0)).alias("observed_arrivals"),
            F.coalesce("observed_shipments", F.lit(0)).alias("observed_shipments"),
            (F.try_element_at(F.col("arrival_rate_by_hour"), F.col("hour") + 1) * weight).alias("expected_arrivals"),
            (F.try_element_at(F.col("shipment_rate_by_hour"), F.col("hour") + 1) * weight).alias("expected_shipments"),
        )
    )


def site_keys(sites: DataFrame) -> DataFrame:
    """Key each distinct site and compare with the plant key it carries."""
    return sites.select("plant_id", encode_site("latitude", "longitude").alias("site_key")).withColumn(
        "matches", F.col("site_key") == F.col("plant_id"))


def decode_keys(keys: DataFrame) -> DataFrame:
    """Coordinates of each distinct plant key."""
    k = keys.select("plant_id").distinct()
    lat, lon = decode_site(F.col("plant_id"))
    return k.select("plant_id", lat.alias("latitude"), lon.alias("longitude"))

