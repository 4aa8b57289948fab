"""DuckDB SQL stating what the weather jobs return."""

SAT = """
sat AS (
  SELECT DISTINCT plant_id, datetime,
    CASE WHEN isnan(T2M) THEN NULL ELSE T2M END AS T2M, CASE WHEN isnan(RH2M) THEN NULL ELSE RH2M END AS RH2M,
    CASE WHEN isnan(WS10M) THEN NULL ELSE WS10M END AS WS10M,
    CASE WHEN isnan(ALLSKY_SFC_SW_DWN) THEN NULL ELSE ALLSKY_SFC_SW_DWN END AS ALLSKY_SFC_SW_DWN,
    CASE WHEN isnan(T2MDEW) THEN NULL ELSE T2MDEW END AS T2MDEW, CASE WHEN isnan(PS) THEN NULL ELSE PS END AS PS,
    CASE WHEN isnan(TSOIL_54CM) THEN NULL ELSE TSOIL_54CM END AS TSOIL_54CM
  FROM satellite
)"""

WEATHER_STAGING_SQL = f"""WITH {SAT} SELECT plant_id, datetime, T2M AS temp_2m, RH2M AS rh_2m, WS10M AS wind_speed_10m,
  ALLSKY_SFC_SW_DWN AS shortwave_radiation, T2MDEW AS dew_point_2m, PS AS pressure, TSOIL_54CM AS t_soil_54cm FROM sat"""

WEATHER_CALENDAR_SQL = f"""WITH {SAT} SELECT plant_id, datetime, CAST(year(datetime) AS INT) AS year,
  CAST(month(datetime) AS INT) AS month, CAST(day(datetime) AS INT) AS day, CAST(hour(datetime) AS INT) AS hour,
  CAST(minute(datetime) AS INT) AS minute, CAST(second(datetime) AS INT) AS second,
  CAST(dayofyear(datetime) AS INT) AS day_of_year, T2M AS temp_2m, RH2M / 100.0 AS rh_fraction,
  WS10M AS wind_speed_10m, ALLSKY_SFC_SW_DWN AS shortwave_radiation, T2MDEW AS dew_point_2m,
  PS * 1000.0 AS pressure_pa, TSOIL_54CM AS t_soil_54cm FROM sat"""

WEATHER_PAYLOAD_ROWS = """
p AS (
  SELECT request_id, fetched_at, latitude, longitude,
    CAST(json_extract(payload, '$.hourly.time') AS VARCHAR[]) AS t,
    CAST(json_extract(payload, '$.hourly.temperature_2m') AS DOUBLE[]) AS a1,
    CAST(json_extract(payload, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS a2,
    CAST(json_extract(payload, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS a3,
    CAST(json_extract(payload, '$.hourly.shortwave_radiation') AS DOUBLE[]) AS a4,
    CAST(json_extract(payload, '$.hourly.dewpoint_2m') AS DOUBLE[]) AS a5,
    CAST(json_extract(payload, '$.hourly.surface_pressure') AS DOUBLE[]) AS a6,
    CAST(json_extract(payload, '$.hourly.soil_temperature_54cm') AS DOUBLE[]) AS a7
  FROM weather_payloads
),
rows AS (
  SELECT request_id, fetched_at, latitude, longitude, i,
    strptime(t[i], '%Y-%m-%dT%H:%M') AS datetime,
    a1[i] AS T2M, a2[i] AS RH2M, a3[i] AS WS10M, a4[i] AS ALLSKY_SFC_SW_DWN, a5[i] AS T2MDEW,
    a6[i] / 10.0 AS PS, a7[i] AS TSOIL_54CM
  FROM p, range(1, len(t) + 1) AS r(i)
)"""

WEATHER_PAYLOAD_INGEST_SQL = f"""WITH {WEATHER_PAYLOAD_ROWS}
SELECT request_id, fetched_at, latitude, longitude, datetime, T2M, RH2M, WS10M, ALLSKY_SFC_SW_DWN, T2MDEW, PS, TSOIL_54CM FROM rows"""

# Plant keys come from facilities by exact coordinates, as requested sites are facility sites.
WEATHER_REVISION_UPSERT_SQL = f"""WITH {SAT}, {WEATHER_PAYLOAD_ROWS},
keyed AS (
  SELECT f.plant_id, r.datetime, r.fetched_at, r.request_id, r.T2M, r.RH2M, r.WS10M, r.ALLSKY_SFC_SW_DWN, r.T2MDEW,
    r.PS, r.TSOIL_54CM
  FROM rows r JOIN facilities f ON f.latitude = r.latitude AND f.longitude = r.longitude
  WHERE r.datetime IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, datetime ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM keyed) WHERE rn = 1
)
SELECT plant_id, datetime, T2M, RH2M, WS10M, ALLSKY_SFC_SW_DWN, T2MDEW, PS, TSOIL_54CM, 'payload' AS source FROM latest
UNION ALL
SELECT s.plant_id, s.datetime, s.T2M, s.RH2M, s.WS10M, s.ALLSKY_SFC_SW_DWN, s.T2MDEW, s.PS, s.TSOIL_54CM, 'satellite'
FROM sat s ANTI JOIN latest l ON s.plant_id = l.plant_id AND s.datetime = l.datetime"""
