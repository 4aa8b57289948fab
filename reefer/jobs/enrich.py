"""Enrichment and lookup jobs: site keys, elevations, pending slices, parameters, seasonal
traffic, weather as of each reading, psychrometrics, compressor efficiency and the energy slope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.functions import physics
from reefer.operators import curves, energy, lookups, staging
from reefer.operators.series import asof_join, distinct_by_hour
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan

PENDING_RANGE = ("2024-10-01", "2025-03-31")
WEATHER_COLS = [("temp_2m", "T2M"), ("rh_2m", "RH2M"), ("wind_speed_10m", "WS10M"),
                ("shortwave_radiation", "ALLSKY_SFC_SW_DWN"), ("pressure", "PS"), ("t_soil_54cm", "TSOIL_54CM")]


def site_key_decode(spark: SparkSession, root: str) -> DataFrame:
    keys = load(spark, root, "telemetry", distinct=False).select("plant_id").distinct()
    return lookups.decode_keys(keys)


def site_key_encode(spark: SparkSession, root: str) -> DataFrame:
    return lookups.site_keys(load(spark, root, "facilities"))


def elevation_cache_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per plant elevation from the cache; the distinct misses land as the fetch list."""
    found, misses = lookups.elevation_lookup(load(spark, root, "facilities"), load(spark, root, "elevation_cache"))
    misses.write.parquet(f"{run_dir(spark, 'elevation_fetch_list')}/to_fetch")
    return found


def pending_month_slices(spark: SparkSession, root: str) -> DataFrame:
    landed = raw_scan(spark, root, "telemetry").select("fruit_type", "datetime")
    return lookups.pending_months(landed, load(spark, root, "products"), *PENDING_RANGE)


def product_parameter_attach(spark: SparkSession, root: str) -> DataFrame:
    keys = raw_scan(spark, root, "telemetry").select("plant_id", "fruit_type").distinct()
    return lookups.attach_params(keys, load(spark, root, "facilities"), load(spark, root, "products"))


def seasonal_traffic_check(spark: SparkSession, root: str) -> DataFrame:
    return lookups.seasonal_expectation(load(spark, root, "movements"), load(spark, root, "products"))


def readings_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with the plant's latest weather row at or before each reading."""
    readings = distinct_by_hour(raw_scan(spark, root, "telemetry"))
    sat = load(spark, root, "satellite")
    times = raw_scan(spark, root, "telemetry").select("plant_id", "datetime")
    return asof_join(readings, sat, ["plant_id"], "datetime", "datetime", [c for _, c in WEATHER_COLS], "w",
                     buckets_from=times)


def telemetry_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    j = readings_with_weather(spark, root)
    return j.select("plant_id", "room_id", "datetime", "fruit_type", F.col("T_room").alias("t_room"),
                    F.col("w.datetime").alias("weather_datetime"),
                    *[F.col(f"w.{src}").alias(name) for name, src in WEATHER_COLS])


def psychrometric_enrich(spark: SparkSession, root: str) -> DataFrame:
    j = readings_with_weather(spark, root)
    t, rh, p = F.col("T_room"), F.col("RH_room"), F.col("w.PS") * 1000.0
    ps = physics.p_sat(t)
    pw = rh * ps
    w = physics.humidity_ratio(pw, p)
    return j.select("plant_id", "room_id", "datetime", ps.alias("p_sat_pa"), pw.alias("p_w_pa"),
                    w.alias("humidity_ratio"), physics.air_density(p, w, t).alias("air_density_kg_m3"),
                    physics.latent_heat(t).alias("h_fg_j_kg"))


def hourly_weather(spark: SparkSession, root: str, hourly: DataFrame) -> DataFrame:
    """Hourly model rows with the plant's latest weather at or before the hour start."""
    sat = load(spark, root, "satellite")
    times = raw_scan(spark, root, "telemetry").select("plant_id", F.col("datetime").alias("hour_start"))
    return asof_join(hourly, sat, ["plant_id"], "hour_start", "datetime", [c for _, c in WEATHER_COLS], "w",
                     buckets_from=times)


def compressor_expected_efficiency(spark: SparkSession, root: str) -> DataFrame:
    staged = staging.stage_telemetry(raw_scan(spark, root, "telemetry"))
    hourly = energy.hourly_with_evaporator(staged).select(
        "plant_id", "fruit_type", "hour_start", "avg_t_room", "one_hour_duty_cycle_cooling", "avg_w_compressor_kw")
    h = hourly_weather(spark, root, hourly)
    fac = load(spark, root, "facilities").select("plant_id", "rated_cooling_w")
    h = h.join(fac, "plant_id", "left")
    amb = F.col("w.T2M")
    rated = F.coalesce("rated_cooling_w", F.lit(lookups.DEFAULT_RATED_COOLING_W))
    cop = physics.expected_cop("avg_t_room", amb)
    cap = F.when(amb.isNotNull(), physics.derated_capacity(rated, amb))
    load_w = cap * F.col("one_hour_duty_cycle_cooling")
    exp_kw = load_w / (F.lit(1000.0) * cop)
    return h.select("plant_id", "fruit_type", "hour_start", amb.alias("ambient_c"), cop.alias("expected_cop"),
                    cap.alias("capacity_w"), exp_kw.alias("expected_kw"), (exp_kw + load_w / 1000.0).alias("condenser_kw"),
                    F.col("avg_w_compressor_kw").alias("measured_kw"))


def compressor_drift_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly compressor energy against what weather and duty explain, its change and the plants' ranks."""
    return energy.monthly_drift(compressor_expected_efficiency(spark, root))


def energy_temperature_slope(spark: SparkSession, root: str) -> DataFrame:
    daily = energy.energy_daily(energy.telemetry_hourly(staging.stage_telemetry(raw_scan(spark, root, "telemetry"))))
    temp = load(spark, root, "satellite").groupBy("plant_id", F.to_date("datetime").alias("date")).agg(
        F.avg("T2M").alias("t_out"))
    pts = daily.join(temp, ["plant_id", "date"]).where(
        F.col("daily_compressor_energy_kwh").isNotNull() & F.col("t_out").isNotNull())
    fit = curves.grouped_ols(pts, ["plant_id", "fruit_type"], "t_out", "daily_compressor_energy_kwh")
    return fit.where(F.col("n") > 0).select("plant_id", "fruit_type", F.col("n").alias("n_days"),
                                            F.col("slope").alias("slope_kwh_per_c"), F.col("intercept").alias("intercept_kwh"))

