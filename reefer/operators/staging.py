"""Staging models: typed, renamed copies of the raw tables, one row per distinct row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.sources.raw import REPEAT_KEYS, clean
from reefer.sources.schemas import LOT_EVENTS

TELEMETRY_STAGED = [
    ("plant_id", "plant_id"), ("room_id", "room_id"), ("datetime", "datetime"),
    ("T_room", "t_room"), ("T_pulp", "t_pulp"), ("RH_room", "rh_room"), ("CO2_ppm", "co2_ppm"),
    ("O2_pct", "o2_pct"), ("W_compressor_kw", "w_compressor_kw"), ("T_evap_in_air", "t_evap_in_air"),
    ("T_evap_out_air", "t_evap_out_air"), ("RH_evap_out", "rh_evap_out"),
    ("m_dot_evap_air_kg_s", "m_dot_evap_air_kg_s"),
]

WEATHER_STAGED = [
    ("T2M", "temp_2m"), ("RH2M", "rh_2m"), ("WS10M", "wind_speed_10m"),
    ("ALLSKY_SFC_SW_DWN", "shortwave_radiation"), ("T2MDEW", "dew_point_2m"), ("PS", "pressure"),
    ("TSOIL_54CM", "t_soil_54cm"),
]


def telemetry_columns(df: DataFrame) -> DataFrame:
    """Lower-case telemetry names with the 0/1 flags widened to bigint; no filter."""
    return df.select(
        *[F.col(a).alias(b) for a, b in TELEMETRY_STAGED],
        F.col("cooling_call").cast("bigint").alias("cooling_call"),
        F.col("humidifier_call").cast("bigint").alias("humidifier_call"),
        "fruit_type",
    )


def stage_telemetry(raw: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct raw readings, NaN as NULL, lower-case names, widened flags.

    Glitch values such as the -127 probe failure stay: staging types, it
    does not judge.  ``by_day`` deals them out by ranges of days.
    """
    return telemetry_columns(clean(raw, key=REPEAT_KEYS["telemetry"], by_day=by_day))


def stage_batches(raw: DataFrame) -> DataFrame:
    """Distinct closed-lot rows with typed columns; open rows stay."""
    return clean(raw, key=REPEAT_KEYS["batches"]).select(
        "plant_id", "batch_id", "fruit_type", "quality_grade", "arrival_ts", "first_dispatch_ts",
        "final_dispatch_ts", "mass_kg_initial", "mass_kg_remaining", "tunnel_exit_temp_c",
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Distinct lot events, columns kept, plus the event day."""
    return clean(raw).select(*LOT_EVENTS.fieldNames(), F.to_date("timestamp").alias("event_date"))


def stage_weather(raw: DataFrame) -> DataFrame:
    """Distinct hourly weather rows with the staged names."""
    return clean(raw, key=REPEAT_KEYS["satellite"]).select("plant_id", "datetime", *[F.col(a).alias(b) for a, b in WEATHER_STAGED])


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Give ``df`` exactly the columns of ``schema``, in order and type.

    Missing columns become typed NULLs, so a chunk without rows or without
    some columns still unions by name with full chunks without widening or
    losing types.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
