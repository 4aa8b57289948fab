"""Thermal jobs: water loss, door infiltration, envelope loads, coil split, produce heat, sensor noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefer.functions import physics
from reefer.functions.columns import clip, hour_start
from reefer.operators import audits, curves, energy, ledger, lookups, signals, staging, thermal
from reefer.operators.dims import fruit_dim
from reefer.operators.series import asof_join, distinct_by_hour
from reefer.operators.stock import hourly_stock
from reefer.session import run_dir
from reefer.sources.raw import load, raw_scan
from reefer.sources.sinks import write_table

KEY = ["plant_id", "fruit_type"]
ROOM = ["plant_id", "room_id"]
WEATHER = ("t_amb", "rh_amb", "wind", "ghi", "pressure_pa", "t_soil")
TEMPERATURES = ("T_room", "T_pulp", "T_evap_in_air", "T_evap_out_air")


def _readings(spark, root, by_hour=False):
    """Telemetry without failed probes: temperatures outside the physical limits are NULL.

    ``by_hour`` deals the readings out for a join with the weather of each.
    """
    ok = lambda c: F.when(F.col(c).between(audits.TEMP_MIN_C, audits.TEMP_MAX_C), F.col(c))
    readings = distinct_by_hour(raw_scan(spark, root, "telemetry")) if by_hour else load(spark, root, "telemetry")
    return readings.withColumns({c: ok(c) for c in TEMPERATURES})


def _respiration(spark, root):
    """Respiration curves, one row per fruit."""
    return curves.curves(curves.respiration_long(load(spark, root, "respiration"))).withColumnRenamed("fruit", "fruit_type")


def _room_stock(spark, root, readings):
    """The stock of every hour, in equal parts over the rooms that hold the fruit."""
    rooms = readings.groupBy(*KEY).agg(F.countDistinct("room_id").alias("n_rooms"))
    return _stock(spark, root).join(rooms, KEY).withColumn("stock_kg", F.col("stock_kg") / F.col("n_rooms")).drop("n_rooms")


def _weather_at(spark, root, df, ts, times=None):
    """``df`` (rows keyed by plant at time ``ts``, those of ``times`` or telemetry) with the plant's latest weather."""
    sat = load(spark, root, "satellite")
    if times is None:
        times = raw_scan(spark, root, "telemetry").select("plant_id", F.col("datetime").alias(ts))
    j = asof_join(df, sat, ["plant_id"], ts, "datetime", ["T2M", "RH2M", "WS10M", "ALLSKY_SFC_SW_DWN", "PS", "TSOIL_54CM"],
                  "w", buckets_from=times)
    return j.withColumns({
        "t_amb": F.col("w.T2M"), "rh_amb": F.col("w.RH2M") / 100.0, "wind": F.col("w.WS10M"),
        "ghi": F.col("w.ALLSKY_SFC_SW_DWN"), "pressure_pa": F.col("w.PS") * 1000.0, "t_soil": F.col("w.TSOIL_54CM"),
    }).drop("w")


def _room_hours(spark, root, readings, measures):
    """Per plant, room, fruit and hour: sum and count of each column in ``measures``, and the hour's weather.

    The readings are read once.  Their sums are landed, a few hundred times
    smaller, and every hourly mean of a room or a fruit follows from them.
    """
    sums = [f(c).alias(f"{c}_{f.__name__}") for c in measures for f in (F.sum, F.count)]
    hours = readings.groupBy("plant_id", "room_id", "fruit_type", hour_start("datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), *sums)
    hours = write_table(hours, run_dir(spark, "room-hours"))
    return _weather_at(spark, root, hours, "hour_start", hours)


def _hourly(room_hours, keys, measures, *more):
    """``room_hours`` pooled by ``keys`` and hour: means of ``measures`` (name: column) and the plant's weather."""
    mean = lambda c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count"))
    return room_hours.groupBy(*keys, "hour_start").agg(
        *[mean(c).alias(name) for name, c in measures.items()], *[F.any_value(c).alias(c) for c in WEATHER], *more)


def _stock(spark, root):
    """Stock per hour over the whole event log."""
    state_keys, state_lots = ledger.parse_state(raw_scan(spark, root, "ledger_state"))
    return hourly_stock(load(spark, root, "lot_events"), state_keys, state_lots)


def daily_water_loss(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transpiration of the stock on hand and its running total per day, reset at midnight.

    Rate (kg/s) = k_p x stock x (p_sat(pulp) - vapour pressure of the room
    air), never negative, from the hour's mean readings; the running sum
    is also given as a share of the hour's stock (divisor at least 1e-6 kg).
    """
    readings = _readings(spark, root)
    hourly = readings.groupBy(*KEY, hour_start("datetime").alias("hour_start")).agg(
        F.avg("T_pulp").alias("t_pulp"), F.avg("T_room").alias("t_room"), F.avg("RH_room").alias("rh_room"))
    prod = load(spark, root, "products").select("fruit_type", "k_p")
    j = hourly.join(_stock(spark, root), [*KEY, "hour_start"]).join(fruit_dim(prod), "fruit_type", "left")
    rate = clip(F.col("k_p") * F.col("stock_kg") * (physics.p_sat("t_pulp") - F.col("rh_room") * physics.p_sat("t_room")), lo=0.0)
    j = j.withColumn("transpiration_kg_h", rate * 3600.0).withColumn("date", F.to_date("hour_start"))
    w = Window.partitionBy(*KEY, "date").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("water_loss_kg", F.sum("transpiration_kg_h").over(w))
    return j.select(*KEY, "date", "hour_start", "stock_kg", "transpiration_kg_h", "water_loss_kg",
                    (F.col("water_loss_kg") / F.greatest(F.col("stock_kg"), F.lit(1e-6)) * 100.0).alias("water_loss_pct"))


def _door_infiltration(spark, root, per, room_hours=None):
    if room_hours is None:
        room_hours = _room_hours(spark, root, _readings(spark, root), ["T_room", "RH_room"])
    climate = _hourly(room_hours, ROOM, {"avg_t_room": "T_room", "avg_rh_room": "RH_room"})
    openings = signals.opening_times(raw_scan(spark, root, "door_openings"))  # repeats open no door twice
    return thermal.door_infiltration(openings, climate, load(spark, root, "facilities"), per)


def door_infiltration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Air, heat and moisture let in through door spans per plant, room, door and day."""
    return _door_infiltration(spark, root, "day")


def door_infiltration_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The same per clock hour, to set beside the hourly envelope and coil loads."""
    return _door_infiltration(spark, root, "hour")


def heat_load_breakdown_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Loads of one room at the hour's mean temperature; all rooms of a plant are built alike."""
    staged = staging.telemetry_columns(_readings(spark, root))
    hourly = energy.telemetry_hourly(staged).select(*KEY, "hour_start", "avg_t_room")
    h = thermal.envelope_loads(_weather_at(spark, root, hourly, "hour_start"), load(spark, root, "facilities"),
                               lookups.DEFAULT_RATED_COOLING_W)
    return h.select(*KEY, "hour_start", "avg_t_room", F.col("t_amb").alias("ambient_c"), "wall_w", "inner_wall_w",
                    "roof_w", "floor_w", "leakage_w", "fan_w", "total_w")


def coil_load_split_hourly(spark: SparkSession, root: str) -> DataFrame:
    readings = _weather_at(spark, root, _readings(spark, root, by_hour=True), "datetime")
    prod = load(spark, root, "products").select("fruit_type", "t_coil_ref_c")
    fac = load(spark, root, "facilities").select("plant_id", "rated_cooling_w")
    r = readings.join(fruit_dim(prod), "fruit_type", "left").join(fac, "plant_id", "left")
    cap = physics.derated_capacity(F.coalesce("rated_cooling_w", F.lit(lookups.DEFAULT_RATED_COOLING_W)), F.col("t_amb"))
    r = thermal.coil_split(r, cap)
    return r.groupBy(*KEY, hour_start("datetime").alias("hour_start")).agg(
        F.avg("q_w").alias("cooling_w"), F.avg("latent_w").alias("latent_w"), F.avg("sensible_w").alias("sensible_w"),
        F.try_divide(F.sum("latent_w"), F.when(F.sum("q_w") != 0, F.sum("q_w"))).alias("latent_share"),
        (F.sum("condensate_kg_s") * 10.0).alias("condensate_kg"), F.avg("condensing").alias("condensing_share"),
        F.avg("outlet_rh").alias("avg_outlet_rh"), F.avg("humidifier_w").alias("humidifier_w"))


def produce_heat_load(spark: SparkSession, root: str) -> DataFrame:
    """Heat and gas exchange of each room's share of the stock, per reading."""
    readings = _weather_at(spark, root, _readings(spark, root, by_hour=True), "datetime").withColumn(
        "hour_start", hour_start("datetime"))
    cv = _respiration(spark, root)
    prod = load(spark, root, "products").select("fruit_type", "cp_fruit_j_kg_k", "k_p")
    fac = load(spark, root, "facilities").select(
        "plant_id", (F.col("room_length_m") * F.col("room_width_m") * F.col("room_height_m")).alias("room_volume_m3"))
    r = (readings.join(_room_stock(spark, root, raw_scan(spark, root, "telemetry")), [*KEY, "hour_start"])
         .join(fruit_dim(cv), "fruit_type", "left").join(fruit_dim(prod), "fruit_type", "left")
         .join(fac, "plant_id", "left"))
    out = thermal.produce_load(curves.with_rate(r, "T_pulp", "r_mg_kg_h"))
    return out.select("plant_id", "room_id", "datetime", "fruit_type", "stock_kg", "r_mg_kg_h", "respiration_heat_w",
                      "fruit_to_air_w", "transpiration_kg_s", "co2_ml_kg_h", "co2_ppm_per_h", "o2_pct_per_h")


def readings_noise_perturb(spark: SparkSession, root: str) -> DataFrame:
    return thermal.perturb(load(spark, root, "telemetry"))


def heat_balance_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per plant, fruit and hour, per logging room: the modelled heat loads beside the heat removed.

    Loads: the envelope breakdown (walls, roof, floor, leakage, fans), door
    infiltration of the key's rooms and the stock's respiration heat (while
    the stock is known), each per room.  Removed heat = measured compressor
    power x expected COP, in hours when the compressor runs above the energy
    mart's power floor.  ``explained_share`` = loads / removed heat shows
    how much of the cooling the models account for.
    """
    fac = load(spark, root, "facilities")
    readings = curves.with_rate(_readings(spark, root).join(fruit_dim(_respiration(spark, root)), "fruit_type", "left"),
                                "T_pulp", "r_mg_kg_h")
    room_hours = _room_hours(spark, root, readings, ["T_room", "RH_room", "r_mg_kg_h", "W_compressor_kw"])
    hourly = _hourly(room_hours, KEY, {"avg_t_room": "T_room", "r_mg_kg_h": "r_mg_kg_h", "measured_kw": "W_compressor_kw"},
                     F.countDistinct("room_id").alias("n_rooms"))
    # A room's door heat goes to the fruits it held in that hour, by their share of its readings.
    shares = room_hours.select(*ROOM, "fruit_type", "hour_start", (F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy(*ROOM, "hour_start"))).alias("share"))
    doors = (_door_infiltration(spark, root, "hour", room_hours).join(shares, [*ROOM, "hour_start"])
             .groupBy(*KEY, "hour_start").agg((F.sum(F.col("heat_kj") * F.col("share")) * 1000.0 / 3600.0).alias("door_total_w")))
    j = (thermal.envelope_loads(hourly, fac, lookups.DEFAULT_RATED_COOLING_W).withColumnRenamed("total_w", "envelope_w")
         .join(doors, [*KEY, "hour_start"], "left").join(_room_stock(spark, root, room_hours), [*KEY, "hour_start"], "left"))
    removed_w = F.when(F.col("measured_kw") > energy.MIN_POWER_KW,
                       F.col("measured_kw") * 1000.0 * physics.expected_cop("avg_t_room", F.col("t_amb")))
    j = j.withColumns({"respiration_room_w": thermal.respiration_heat(F.col("r_mg_kg_h"), F.col("stock_kg")), "removed_w": removed_w})
    door_w = F.coalesce(F.col("door_total_w"), F.lit(0.0)) / F.col("n_rooms")
    resp_w = F.col("respiration_room_w")
    load_w = F.col("envelope_w") + door_w + F.coalesce(resp_w, F.lit(0.0))
    return j.select(*KEY, "hour_start", "n_rooms", "envelope_w", door_w.alias("door_w"), resp_w.alias("respiration_w"),
                    load_w.alias("load_w"), "removed_w",
                    F.try_divide(load_w, F.when(F.col("removed_w") != 0, F.col("removed_w"))).alias("explained_share"))
