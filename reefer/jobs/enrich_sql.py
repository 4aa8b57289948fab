"""DuckDB SQL stating what the lookup, series and enrichment jobs return."""

from reefer.jobs.energy_sql import DAILY, HOURLY, READINGS
from reefer.jobs.weather_sql import SAT

PENDING_MONTH_SLICES_SQL = """
WITH months AS (
  SELECT DISTINCT p.fruit_type, CAST(m AS DATE) AS month_start
  FROM products p, generate_series(DATE '2024-10-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS g(m)
), have AS (SELECT DISTINCT fruit_type, CAST(date_trunc('month', datetime) AS DATE) AS month_start FROM telemetry)
SELECT m.fruit_type, m.month_start, CAST(last_day(m.month_start) AS DATE) AS month_end
FROM months m ANTI JOIN have h ON m.fruit_type = h.fruit_type AND m.month_start = h.month_start"""

PRODUCT_PARAMETER_ATTACH_SQL = """
WITH keys AS (SELECT DISTINCT plant_id, fruit_type FROM telemetry)
SELECT k.plant_id, k.fruit_type,
  CASE WHEN isnan(f.room_length_m * f.room_width_m * f.room_height_m) THEN NULL
       ELSE f.room_length_m * f.room_width_m * f.room_height_m END AS room_volume_m3,
  CASE WHEN isnan(f.rated_cooling_w) THEN NULL ELSE f.rated_cooling_w END AS rated_cooling_w,
  CASE WHEN isnan(f.capacity_kg) THEN NULL ELSE f.capacity_kg END AS capacity_kg,
  p.setpoint_c, p.target_rh, p.cp_fruit_j_kg_k, p.k_p, p.t_coil_ref_c, p.tunnel_exit_temp_c
FROM keys k LEFT JOIN facilities f ON k.plant_id = f.plant_id LEFT JOIN products p ON k.fruit_type = p.fruit_type"""

EVENT_TYPE_LABELS_SQL = """
SELECT DISTINCT plant_id, "timestamp", event_type, batch_id,
  CASE WHEN isnan(mass_kg) THEN NULL ELSE mass_kg END AS mass_kg, fruit_type, quality_grade,
  CASE WHEN isnan(tunnel_exit_temp_c) THEN NULL ELSE tunnel_exit_temp_c END AS tunnel_exit_temp_c,
  CASE event_type WHEN 'arrival' THEN 'Intake' WHEN 'dispatch' THEN 'Shipment'
                  WHEN 'dispatch_eod' THEN 'End-of-day clearance' END AS event_label
FROM lot_events"""

RESPIRATION_LONG_SQL = """
SELECT fruit, CAST(t AS DOUBLE) AS temperature_c,
  CASE WHEN isnan(r) THEN NULL ELSE r END AS respiration
FROM respiration, (VALUES (0), (5), (10), (15), (20), (25)) AS v(t),
  LATERAL (SELECT CASE t WHEN 0 THEN r_0c WHEN 5 THEN r_5c WHEN 10 THEN r_10c WHEN 15 THEN r_15c
                         WHEN 20 THEN r_20c ELSE r_25c END AS r)"""

TELEMETRY_GAP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT plant_id, room_id, datetime FROM telemetry),
l AS (SELECT plant_id, room_id, lag(datetime) OVER (PARTITION BY plant_id, room_id ORDER BY datetime) AS gap_start,
             datetime AS gap_end FROM r)
SELECT plant_id, room_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
  CAST(ceil((epoch(gap_end) - epoch(gap_start)) / 10.0) - 1 AS BIGINT) AS missing_readings
FROM l WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 10"""

TELEMETRY_DECIMATE_SQL = f"""WITH {READINGS}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id, room_id ORDER BY datetime) - 1 AS rn FROM readings)
WHERE rn % 10 = 0"""

TELEMETRY_WEATHER_ASOF_SQL = f"""WITH {READINGS}, {SAT}
SELECT r.plant_id, r.room_id, r.datetime, r.fruit_type, r.t_room, s.datetime AS weather_datetime,
  s.T2M AS temp_2m, s.RH2M AS rh_2m, s.WS10M AS wind_speed_10m, s.ALLSKY_SFC_SW_DWN AS shortwave_radiation,
  s.PS AS pressure, s.TSOIL_54CM AS t_soil_54cm
FROM readings r ASOF LEFT JOIN sat s ON r.plant_id = s.plant_id AND r.datetime >= s.datetime"""

ELEVATION_CACHE_LOOKUP_SQL = """
WITH c AS (SELECT round_even(latitude, 4) AS latitude, round_even(longitude, 4) AS longitude,
                  max(elevation_m) AS elevation_m FROM elevation_cache GROUP BY 1, 2)
SELECT f.plant_id, round_even(f.latitude, 4) AS latitude, round_even(f.longitude, 4) AS longitude, c.elevation_m,
  c.latitude IS NOT NULL AS cached
FROM facilities f LEFT JOIN c ON round_even(f.latitude, 4) = c.latitude AND round_even(f.longitude, 4) = c.longitude"""

ENERGY_TEMPERATURE_SLOPE_SQL = f"""WITH {READINGS}, {HOURLY}, {DAILY}, {SAT},
t AS (SELECT plant_id, CAST(datetime AS DATE) AS date, avg(T2M) AS t_out FROM sat GROUP BY 1, 2),
pts AS (SELECT d.plant_id, d.fruit_type, t.t_out AS x, d.daily_compressor_energy_kwh AS y
        FROM daily d JOIN t ON d.plant_id = t.plant_id AND d.date = t.date
        WHERE d.daily_compressor_energy_kwh IS NOT NULL AND t.t_out IS NOT NULL)
SELECT plant_id, fruit_type, count(*) AS n_days,
  CASE WHEN isnan(regr_slope(y, x)) THEN 0.0 ELSE coalesce(regr_slope(y, x), 0.0) END AS slope_kwh_per_c,
  CASE WHEN isnan(regr_intercept(y, x)) THEN 0.0 ELSE coalesce(regr_intercept(y, x), 0.0) END AS intercept_kwh
FROM pts GROUP BY 1, 2"""

SEASONAL_TRAFFIC_CHECK_SQL = """
WITH mv AS (SELECT DISTINCT * FROM movements),
days AS (SELECT DISTINCT plant_id, fruit_type, CAST(ts AS DATE) AS date FROM mv),
grid AS (SELECT d.*, CAST(h AS INT) AS hour FROM days d, range(24) AS r(h)),
obs AS (SELECT plant_id, fruit_type, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INT) AS hour,
          count(*) FILTER (WHERE delta_kg > 0) AS a, count(*) FILTER (WHERE delta_kg < 0) AS s
        FROM mv GROUP BY 1, 2, 3, 4)
SELECT g.plant_id, g.fruit_type, g.date, g.hour, coalesce(o.a, 0) AS observed_arrivals,
  coalesce(o.s, 0) AS observed_shipments,
  p.arrival_rate_by_hour[g.hour + 1] * p.monthly_weight[month(g.date)]
    * coalesce(p.yearly_weight[CAST(year(g.date) AS INT)], p.yearly_weight[list_max(map_keys(p.yearly_weight))]) AS expected_arrivals,
  p.shipment_rate_by_hour[g.hour + 1] * p.monthly_weight[month(g.date)]
    * coalesce(p.yearly_weight[CAST(year(g.date) AS INT)], p.yearly_weight[list_max(map_keys(p.yearly_weight))]) AS expected_shipments
FROM grid g LEFT JOIN obs o USING (plant_id, fruit_type, date, hour) LEFT JOIN products p ON g.fruit_type = p.fruit_type"""
