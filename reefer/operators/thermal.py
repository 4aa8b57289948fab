"""Thermal enrichment of recorded readings: door infiltration, envelope heat
loads, evaporator coil split, produce heat and gas exchange, and
reproducible sensor noise.  Every job is a join of readings to weather and
parameters followed by native column expressions and grouped aggregates;
none feeds its output back into its input."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefer.functions import physics
from reefer.functions.columns import clip, col, hash_key, hash_normals, hour_start, safe_div

# Door airflow: discharge coefficient of the buoyant flow, wind coefficient (outer door only),
# effectiveness of each door (outer 0.3, inner 0.2), and the plant air the inner door faces:
# 10 deg C + 0.2 x ambient at 65 % relative humidity.
BUOYANT_COEF, WIND_COEF, GRAVITY = 0.221, 0.15, 9.81
DOOR_EFFECTIVENESS = {"ext": 0.3, "int": 0.2}
PLANT_AIR_BASE_C, PLANT_AIR_AMBIENT_SHARE, PLANT_AIR_RH = 10.0, 0.2, 0.65

# Both doors of a room open at once raise the door air exchange by 15 % (not heat or moisture).
BOTH_DOORS_FACTOR = 0.15
# Leakage through the envelope: two air changes a day.
LEAKAGE_AIR_CHANGES_PER_DAY = 2.0

# Envelope: insulation conductance (W/m2K), inside film coefficients for walls and roof,
# outside film 5.7 + 3.8 x wind, solar absorption 0.6, floor factor (W/m2K), fans 2 % of capacity.
PANEL_CONDUCTANCE, H_IN_WALL, H_IN_ROOF = 0.225, 8.0, 6.0
H_OUT_BASE, H_OUT_WIND, SOLAR_ABSORPTION, FLOOR_FACTOR, FAN_SHARE = 5.7, 3.8, 0.6, 0.75, 0.02

# Coil: coil temperature moves 20 % from its reference toward the room; 80 % of cooling is
# latent while condensing and the outlet air reaches 80 % of the way to saturation at the coil.
# Humidifier: 0.0008 kg/s at 95 % efficiency.
COIL_APPROACH, LATENT_SHARE, OUTLET_SATURATION = 0.2, 0.8, 0.8
HUMIDIFIER_KG_S, HUMIDIFIER_EFFICIENCY = 0.0008, 0.95

# Produce: respiration heat 10.61 J per mg CO2, fruit-to-air exchange time constant (ln 8 per day)
# with a floor on the heat capacity, packing density 250 kg/m3 and the free-volume bounds.
RESPIRATION_J_PER_MG, EXCHANGE_RATE_PER_S, MIN_HEAT_CAPACITY = 10.61, math.log(8.0) / 86400.0, 1e4
PACKING_KG_M3, FREE_MIN, FREE_MAX = 250.0, 0.05, 1.0
CO2_G_PER_MOL, R_GAS = 44.0, 8.314


def dry_density(t, p) -> Column:
    return safe_div(col(p), F.lit(physics.R_DRY) * (col(t) + physics.KELVIN))


def door_flow(area, height, rho_warm, rho_cold, wind, outer: Column) -> Column:
    """Volumetric exchange (m3/s) through an open door: buoyant and wind flows combined."""
    r = safe_div(rho_warm, rho_cold)
    gap = F.greatest(F.lit(0.0), F.lit(1.0) - r)
    buoyant = (F.lit(BUOYANT_COEF) * area * F.sqrt(F.lit(GRAVITY) * height) * F.sqrt(gap)
               * F.pow(F.lit(2.0) / (F.lit(1.0) + F.pow(r, F.lit(-1.0 / 3.0))), F.lit(1.5)))
    windf = F.when(outer, F.lit(WIND_COEF) * area * F.coalesce(wind, F.lit(0.0))).otherwise(F.lit(0.0))
    return F.sqrt(buoyant * buoyant + windf * windf)


def door_seconds(openings: DataFrame) -> DataFrame:
    """Seconds open per plant, room, door and clock hour, and seconds of these with another door open too.

    ``openings`` have ``span_start`` and ``span_end``; those of one door may
    repeat or overlap.  Cut at the hours, they meet in one shuffle by room
    and hour.  There each is trimmed to what earlier ones of its door leave
    uncovered, and a sweep over all openings and closings keeps the door
    time so far (two open doors count twice a second): what it gains while
    a door is open, less the time of that door itself, is the time of others.
    """
    room = ["plant_id", "room_id", "hour_start"]
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("span_end"))
    hours = F.sequence(hour_start("span_start"), hour_start(last), F.expr("INTERVAL 1 HOUR"))
    second = lambda ts: F.timestamp_diff("SECOND", F.col("hour_start"), ts)
    pieces = (
        openings.where("span_end > span_start").select("plant_id", "room_id", "door", "span_start", "span_end", F.explode(hours).alias("hour_start"))
        .select(*room, "door", F.greatest(F.lit(0), second(F.col("span_start"))).alias("lo"), F.least(F.lit(3600), second(F.col("span_end"))).alias("hi"))
        .repartition(*room)
    )
    earlier = Window.partitionBy(*room, "door").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("lo", F.greatest("lo", F.max("hi").over(earlier))).where("hi > lo")
    turn = lambda at, step: F.struct(F.col(at).alias("at"), F.lit(step).alias("step"))
    turns = pieces.select(*room, "door", F.inline(F.array(turn("lo", 1), turn("hi", -1))))
    so_far = Window.partitionBy(*room).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    door_time = F.col("at") * F.sum("step").over(so_far) - F.sum(F.col("step") * F.col("at")).over(so_far)
    open_s = -F.sum(F.col("step") * F.col("at"))
    return turns.withColumn("door_time", door_time).groupBy(*room, "door").agg(
        open_s.cast("double").alias("open_s"), (-F.sum(F.col("step") * F.col("door_time")) - open_s).cast("double").alias("both_s"))


def door_infiltration(openings: DataFrame, room_hours: DataFrame, facilities: DataFrame, per: str = "day") -> DataFrame:
    """Air, heat and moisture let in through open doors per plant, room, door and day (or hour).

    The seconds of each clock hour (``door_seconds``) join the room's hourly
    climate and the plant's weather on (plant, room, hour).  Seconds in
    which the room's other door is also open add 15 % to the air exchanged.
    """
    fac = facilities.select("plant_id", "outer_door_w_m", "outer_door_h_m", "inner_door_w_m", "inner_door_h_m")
    j = door_seconds(openings).join(room_hours, ["plant_id", "room_id", "hour_start"]).join(fac, "plant_id", "left")
    outer = F.col("door") == "ext"
    width = F.when(outer, F.col("outer_door_w_m")).otherwise(F.col("inner_door_w_m"))
    height = F.when(outer, F.col("outer_door_h_m")).otherwise(F.col("inner_door_h_m"))
    p = F.col("pressure_pa")
    t_amb = F.col("t_amb")
    t_src = F.when(outer, t_amb).otherwise(F.lit(PLANT_AIR_BASE_C) + F.lit(PLANT_AIR_AMBIENT_SHARE) * t_amb)
    rh_src = F.when(outer, F.col("rh_amb")).otherwise(F.lit(PLANT_AIR_RH))
    t_room = F.col("avg_t_room")
    rho_src, rho_room = dry_density(t_src, p), dry_density(t_room, p)
    rho_warm = F.when(t_src >= t_room, rho_src).otherwise(rho_room)
    rho_cold = F.when(t_src >= t_room, rho_room).otherwise(rho_src)
    flow = door_flow(width * height, height, rho_warm, rho_cold, F.col("wind"), outer)
    k = F.when(outer, F.lit(DOOR_EFFECTIVENESS["ext"])).otherwise(F.lit(DOOR_EFFECTIVENESS["int"]))
    m_dot = k * flow * rho_src
    w_src = physics.humidity_ratio(rh_src * physics.p_sat(t_src), p)
    w_room = physics.humidity_ratio(F.col("avg_rh_room") * physics.p_sat(t_room), p)
    j = j.withColumns({
        "air_kg": m_dot * (F.col("open_s") + F.lit(BOTH_DOORS_FACTOR) * F.col("both_s")),
        "heat_kj": m_dot * F.lit(physics.CP_AIR) * (t_src - t_room) * F.col("open_s") / 1000.0,
        "moisture_kg": m_dot * (w_src - w_room) * F.col("open_s"),
    })
    when = F.to_date("hour_start").alias("date") if per == "day" else F.col("hour_start")
    return j.groupBy("plant_id", "room_id", "door", when).agg(
        (F.sum("open_s") / 60.0).alias("open_minutes"), F.sum("air_kg").alias("air_kg"),
        F.sum("heat_kj").alias("heat_kj"), F.sum("moisture_kg").alias("moisture_kg"))


def envelope_loads(hours: DataFrame, facilities: DataFrame, rated_default: float) -> DataFrame:
    """Per hourly row: wall, inner wall, roof, floor, leakage and fan loads (W, heat into one room).

    ``hours`` carries ``avg_t_room`` and the hour's weather (t_amb, ghi,
    wind, t_soil, pressure_pa).  Leakage brings two room volumes of outside
    air a day.
    """
    fac = facilities.select("plant_id", F.col("room_length_m").alias("L"), F.col("room_width_m").alias("W"),
                            F.col("room_height_m").alias("H"), "rated_cooling_w")
    h = hours.join(fac, "plant_id", "left")
    h_o = F.lit(H_OUT_BASE) + F.lit(H_OUT_WIND) * F.coalesce("wind", F.lit(0.0))
    u = lambda h_in, h_out: F.lit(1.0) / (F.lit(1.0) / h_out + F.lit(1.0 / PANEL_CONDUCTANCE) + F.lit(1.0) / h_in)
    t_sol = F.col("t_amb") + F.lit(SOLAR_ABSORPTION) * F.coalesce("ghi", F.lit(0.0)) / h_o
    t_plant = F.lit(PLANT_AIR_BASE_C) + F.lit(PLANT_AIR_AMBIENT_SHARE) * F.col("t_amb")
    t = F.col("avg_t_room")
    L, W, H = F.col("L"), F.col("W"), F.col("H")
    return h.withColumns({
        "wall_w": u(F.lit(H_IN_WALL), h_o) * (F.lit(2.0) * L * H + W * H) * (F.col("t_amb") - t),
        "inner_wall_w": u(F.lit(H_IN_WALL), F.lit(H_IN_WALL)) * W * H * (t_plant - t),
        "roof_w": u(F.lit(H_IN_ROOF), h_o) * L * W * (t_sol - t),
        "floor_w": F.lit(FLOOR_FACTOR) * L * W * (F.col("t_soil") - t),
        "leakage_w": F.lit(LEAKAGE_AIR_CHANGES_PER_DAY / 86400.0) * L * W * H * dry_density(F.col("t_amb"), F.col("pressure_pa"))
        * F.lit(physics.CP_AIR) * (F.col("t_amb") - t),
        "fan_w": F.lit(FAN_SHARE) * F.coalesce("rated_cooling_w", F.lit(rated_default)),
    }).withColumn("total_w", F.col("wall_w") + F.col("inner_wall_w") + F.col("roof_w") + F.col("floor_w")
                  + F.coalesce("leakage_w", F.lit(0.0)) + F.col("fan_w"))


def coil_split(readings: DataFrame, capacity_w: Column) -> DataFrame:
    """Per reading: cooling delivered, its latent and sensible parts, condensate, outlet humidity, humidifier load.

    ``readings`` carries T_room, RH_room, T_evap_out_air, cooling_call,
    humidifier_call, t_coil_ref_c, pressure_pa and the capacity inputs.
    """
    p = F.col("pressure_pa")
    t = F.col("T_room")
    t_coil = F.col("t_coil_ref_c") + F.lit(COIL_APPROACH) * (t - F.col("t_coil_ref_c"))
    w = physics.humidity_ratio(F.col("RH_room") * physics.p_sat(t), p)
    w_sat = physics.humidity_ratio(physics.p_sat(t_coil), p)
    q = capacity_w * F.col("cooling_call").cast("double")
    condensing = (F.col("cooling_call") == 1) & (w > w_sat)
    latent = F.when(condensing, F.lit(LATENT_SHARE) * q).otherwise(q * 0.0)
    h_fg = physics.latent_heat(t)
    w_out = F.when(F.col("cooling_call") == 1, (F.lit(1 - OUTLET_SATURATION)) * w + F.lit(OUTLET_SATURATION) * w_sat).otherwise(w)
    return readings.withColumns({
        "q_w": q, "latent_w": latent, "sensible_w": clip(q - latent, lo=0.0),
        "condensate_kg_s": latent / h_fg, "condensing": condensing.cast("int"),
        "outlet_rh": physics.rh_from_ratio(w_out, p, F.col("T_evap_out_air")),
        "humidifier_w": F.lit(HUMIDIFIER_EFFICIENCY * HUMIDIFIER_KG_S) * physics.latent_heat(t)
        * F.col("humidifier_call").cast("double"),
    })


def respiration_heat(rate_mg_kg_h: Column, stock_kg: Column) -> Column:
    """Heat (W) that the stock gives off at its respiration rate."""
    return rate_mg_kg_h * stock_kg * F.lit(RESPIRATION_J_PER_MG) / 3600.0


def produce_load(readings: DataFrame) -> DataFrame:
    """Per reading with stock mass ``stock_kg``, respiration ``r_mg_kg_h``, cp, k_p, room volume and pressure:
    respiration heat, fruit-to-air exchange, transpiration, CO2 output and O2 uptake."""
    m, r = F.col("stock_kg"), F.col("r_mg_kg_h")
    tp, tr = F.col("T_pulp"), F.col("T_room")
    p = F.col("pressure_pa")
    p_w = F.col("RH_room") * physics.p_sat(tr)
    free = F.col("room_volume_m3") * F.least(F.lit(FREE_MAX), F.greatest(
        F.lit(FREE_MIN), F.lit(1.0) - safe_div(m, F.lit(PACKING_KG_M3) * F.col("room_volume_m3"))))
    co2_ml = r * F.lit(1e-3 / CO2_G_PER_MOL * R_GAS) * (tp + physics.KELVIN) / p * F.lit(1e6)
    ppm_h = safe_div(co2_ml * m, free * 1000.0) * 1000.0
    return readings.withColumns({
        "respiration_heat_w": respiration_heat(r, m),
        "fruit_to_air_w": F.greatest(m * F.col("cp_fruit_j_kg_k"), F.lit(MIN_HEAT_CAPACITY))
        * F.lit(EXCHANGE_RATE_PER_S) * (tp - tr),
        "transpiration_kg_s": clip(F.col("k_p") * m * (physics.p_sat(tp) - p_w), lo=0.0),
        "co2_ml_kg_h": co2_ml,
        "co2_ppm_per_h": ppm_h,
        "o2_pct_per_h": ppm_h / 1e4,
    })


# Sensor noise: (channel, sigma expression, lower clip, upper clip).  Temperatures in deg C,
# humidity sigma in percentage points converted to a fraction.
def _noise_specs():
    cooling = F.col("cooling_call") == 1
    rh_sigma = lambda c: (F.lit(0.5) + F.lit(0.5) * F.greatest(F.lit(0.0), (F.col(c) * 100.0 - 85.0) / 15.0)) / 100.0
    return [
        ("T_room", F.when(cooling, 0.08).otherwise(0.15), None, None),
        ("T_evap_in_air", F.when(cooling, 0.08).otherwise(0.15), None, None),
        ("T_evap_out_air", F.when(cooling, 0.10).otherwise(0.18), None, None),
        ("T_pulp", F.lit(0.04), None, None),
        ("RH_room", rh_sigma("RH_room"), 0.0, 1.0),
        ("RH_evap_out", rh_sigma("RH_evap_out"), 0.0, 1.0),
        ("CO2_ppm", F.lit(0.005) * F.col("CO2_ppm") + 1.0, 0.0, None),
        ("O2_pct", F.lit(0.05), 0.0, None),
        ("W_compressor_kw", F.greatest(F.lit(0.005) * F.col("W_compressor_kw"), F.lit(0.02)), 0.0, None),
        ("m_dot_evap_air_kg_s", F.greatest(F.lit(0.03) * F.col("m_dot_evap_air_kg_s"), F.lit(0.05)), 0.1, None),
    ]


def perturb(readings: DataFrame, seed: int = 11) -> DataFrame:
    """Add reproducible value-dependent Gaussian noise to ten channels, then clip."""
    specs = _noise_specs()
    noise = hash_normals([f"{seed}:{name}" for name, *_ in specs], "_key")
    drawn = readings.withColumn("_key", hash_key("plant_id", "room_id", "datetime")).withColumn("_noise", noise)
    out = {name: clip(F.col(name) + sigma * F.col("_noise")[k], lo, hi) for k, (name, sigma, lo, hi) in enumerate(specs)}
    return drawn.withColumns(out).drop("_key", "_noise")
