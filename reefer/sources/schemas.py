"""Declared schemas of the raw tables.  Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, NTZ = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TELEMETRY = _struct(
    ("plant_id", S), ("room_id", S), ("datetime", NTZ),
    ("T_room", D), ("T_pulp", D), ("RH_room", D), ("CO2_ppm", D), ("O2_pct", D),
    ("W_compressor_kw", D), ("T_evap_in_air", D), ("T_evap_out_air", D), ("RH_evap_out", D),
    ("m_dot_evap_air_kg_s", D), ("cooling_call", T.ByteType()), ("humidifier_call", T.ByteType()),
    ("fruit_type", S),
)

# Landed hourly weather, named as the old loader named it.
SATELLITE = _struct(
    ("plant_id", S), ("datetime", NTZ), ("T2M", D), ("RH2M", D), ("WS10M", D),
    ("ALLSKY_SFC_SW_DWN", D), ("T2MDEW", D), ("PS", D), ("TSOIL_54CM", D),
)
WEATHER_MEASURES = ["T2M", "RH2M", "WS10M", "ALLSKY_SFC_SW_DWN", "T2MDEW", "PS", "TSOIL_54CM"]

WEATHER_PAYLOADS = _struct(
    ("request_id", L), ("fetched_at", NTZ), ("latitude", D), ("longitude", D), ("payload", S),
)

FACILITIES = _struct(
    ("plant_id", S), ("site_name", S), ("latitude", D), ("longitude", D), ("n_rooms", T.IntegerType()),
    ("room_length_m", D), ("room_width_m", D), ("room_height_m", D),
    ("outer_door_w_m", D), ("outer_door_h_m", D), ("inner_door_w_m", D), ("inner_door_h_m", D),
    ("rated_cooling_w", D), ("capacity_kg", D), ("min_shipment_kg", D),
)

ELEVATION_CACHE = _struct(("latitude", D), ("longitude", D), ("elevation_m", D))

PRODUCTS = _struct(
    ("fruit_type", S), ("setpoint_c", D), ("target_rh", D), ("cp_fruit_j_kg_k", D), ("k_p", D),
    ("t_coil_ref_c", D), ("tunnel_exit_temp_c", D),
    ("monthly_weight", T.ArrayType(D)), ("yearly_weight", T.MapType(T.IntegerType(), D)),
    ("arrival_rate_by_hour", T.ArrayType(D)), ("shipment_rate_by_hour", T.ArrayType(D)),
)

RESPIRATION_TEMPS = [0, 5, 10, 15, 20, 25]
RESPIRATION = _struct(("fruit", S), *[(f"r_{t}c", D) for t in RESPIRATION_TEMPS])

MOVEMENTS = _struct(
    ("movement_id", L), ("plant_id", S), ("fruit_type", S), ("ts", NTZ), ("delta_kg", D),
    ("tunnel_exit_temp_c", D), ("quality_grade", S),
)

LOT_EVENTS = _struct(
    ("plant_id", S), ("timestamp", NTZ), ("event_type", S), ("batch_id", L), ("mass_kg", D),
    ("fruit_type", S), ("quality_grade", S), ("tunnel_exit_temp_c", D),
)

BATCHES = _struct(
    ("plant_id", S), ("batch_id", L), ("fruit_type", S), ("arrival_ts", NTZ),
    ("mass_kg_initial", D), ("mass_kg_remaining", D), ("tunnel_exit_temp_c", D),
    ("quality_grade", S), ("first_dispatch_ts", NTZ), ("final_dispatch_ts", NTZ),
)

LEDGER_STATE = _struct(("plant_id", S), ("fruit_type", S), ("saved_at", NTZ), ("state_json", S))

DOOR_OPENINGS = _struct(("plant_id", S), ("room_id", S), ("door", S), ("ts", NTZ), ("duration_s", D))

# An open lot as carried in ledger state.
OPEN_LOT = _struct(
    ("batch_id", L), ("arrival_ts", NTZ), ("mass_kg_initial", D), ("mass_kg_remaining", D),
    ("quality_grade", S), ("tunnel_exit_temp_c", D), ("first_dispatch_ts", NTZ),
)

# The JSON form of ledger state: times are ISO text and a missing time is "NaT".
STATE_JSON = T.StructType([
    T.StructField("next_start", S),
    T.StructField("next_batch_id", L),
    T.StructField("active_batches", T.ArrayType(_struct(
        ("batch_id", L), ("plant_id", S), ("fruit_type", S), ("arrival_ts", S),
        ("mass_kg_initial", D), ("mass_kg_remaining", D), ("tunnel_exit_temp_c", D),
        ("quality_grade", S), ("first_dispatch_ts", S), ("final_dispatch_ts", S),
    ))),
])

RAW = {
    "telemetry": TELEMETRY,
    "satellite": SATELLITE,
    "weather_payloads": WEATHER_PAYLOADS,
    "facilities": FACILITIES,
    "elevation_cache": ELEVATION_CACHE,
    "products": PRODUCTS,
    "respiration": RESPIRATION,
    "movements": MOVEMENTS,
    "lot_events": LOT_EVENTS,
    "batches": BATCHES,
    "ledger_state": LEDGER_STATE,
    "door_openings": DOOR_OPENINGS,
}
