"""DuckDB SQL stating what the energy jobs return, over the raw tables as views.

Used by the tests as an independent statement of each result.
"""

READINGS = """
readings AS (
  SELECT DISTINCT plant_id, room_id, datetime,
    CASE WHEN isnan(T_room) THEN NULL ELSE T_room END AS t_room, CASE WHEN isnan(T_pulp) THEN NULL ELSE T_pulp END AS t_pulp,
    CASE WHEN isnan(RH_room) THEN NULL ELSE RH_room END AS rh_room, CASE WHEN isnan(CO2_ppm) THEN NULL ELSE CO2_ppm END AS co2_ppm,
    CASE WHEN isnan(O2_pct) THEN NULL ELSE O2_pct END AS o2_pct, CASE WHEN isnan(W_compressor_kw) THEN NULL ELSE W_compressor_kw END AS w_compressor_kw,
    CASE WHEN isnan(T_evap_in_air) THEN NULL ELSE T_evap_in_air END AS t_evap_in_air, CASE WHEN isnan(T_evap_out_air) THEN NULL ELSE T_evap_out_air END AS t_evap_out_air,
    CASE WHEN isnan(RH_evap_out) THEN NULL ELSE RH_evap_out END AS rh_evap_out, CASE WHEN isnan(m_dot_evap_air_kg_s) THEN NULL ELSE m_dot_evap_air_kg_s END AS m_dot_evap_air_kg_s,
    CAST(cooling_call AS BIGINT) AS cooling_call, CAST(humidifier_call AS BIGINT) AS humidifier_call, fruit_type
  FROM telemetry
)"""

HOURLY = """
hourly AS (
  SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_start,
    avg(t_room) AS avg_t_room, avg(t_pulp) AS avg_t_pulp, avg(rh_room) AS avg_rh_room,
    avg(co2_ppm) AS avg_co2_ppm, avg(o2_pct) AS avg_o2_pct,
    sum(w_compressor_kw / 360.0) AS compressor_energy_kwh,
    avg(cooling_call) AS one_hour_duty_cycle_cooling, avg(humidifier_call) AS one_hour_duty_cycle_humidifier
  FROM readings GROUP BY 1, 2, 3
)"""

EVAPORATOR = """
evap AS (
  SELECT plant_id, fruit_type, hour_start, q_sensible_kw, w_compressor_kw,
    CASE WHEN w_compressor_kw <> 0 THEN q_sensible_kw / w_compressor_kw END AS cop
  FROM (
    SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_start,
      avg(1006.0 * m_dot_evap_air_kg_s * (t_evap_in_air - t_evap_out_air) / 1000.0) AS q_sensible_kw,
      avg(w_compressor_kw) AS w_compressor_kw
    FROM readings WHERE cooling_call = 1 GROUP BY 1, 2, 3)
)"""

DAILY = """
daily AS (
  SELECT plant_id, fruit_type, CAST(hour_start AS DATE) AS date,
    sum(compressor_energy_kwh) AS daily_compressor_energy_kwh,
    avg(one_hour_duty_cycle_cooling) AS daily_one_hour_duty_cycle_cooling,
    avg(one_hour_duty_cycle_humidifier) AS daily_one_hour_duty_cycle_humidifier
  FROM hourly GROUP BY 1, 2, 3
)"""

MART = """
mart AS (
  SELECT d.plant_id, d.fruit_type, d.date, d.daily_compressor_energy_kwh, d.daily_one_hour_duty_cycle_cooling,
    CASE WHEN avg(e.cop) < 0 THEN 0.0 ELSE avg(e.cop) END AS daily_avg_sensible_cop,
    avg(e.q_sensible_kw) AS daily_avg_q_sensible_kw
  FROM daily d JOIN evap e ON d.plant_id = e.plant_id AND d.fruit_type = e.fruit_type
    AND d.date = CAST(e.hour_start AS DATE)
  WHERE e.w_compressor_kw > 0.01 AND e.cop <= 2.5
  GROUP BY 1, 2, 3, 4, 5
)"""

STAGED_TELEMETRY_SQL = f"WITH {READINGS} SELECT * FROM readings"
TELEMETRY_HOURLY_SQL = f"WITH {READINGS}, {HOURLY} SELECT * FROM hourly"
EVAPORATOR_HOURLY_SQL = f"WITH {READINGS}, {EVAPORATOR} SELECT * FROM evap"
ENERGY_DAILY_SQL = f"WITH {READINGS}, {HOURLY}, {DAILY} SELECT * FROM daily"
ENERGY_OVERVIEW_SQL = f"WITH {READINGS}, {HOURLY}, {EVAPORATOR}, {DAILY}, {MART} SELECT * FROM mart"
MONTH_REFRESH_SQL = (f"WITH {READINGS}, {HOURLY}, {EVAPORATOR}, {DAILY}, {MART} SELECT * FROM mart "
                     "WHERE date >= DATE '2025-03-01' AND date < DATE '2025-04-01'")
DAILY_ENERGY_CHART_SQL = (f"WITH {READINGS}, {HOURLY}, {EVAPORATOR}, {DAILY}, {MART} "
                          "SELECT fruit_type, date, sum(daily_compressor_energy_kwh) AS energy_kwh FROM mart GROUP BY 1, 2")
DAILY_COP_CHART_SQL = (f"WITH {READINGS}, {HOURLY}, {EVAPORATOR}, {DAILY}, {MART} "
                       "SELECT fruit_type, date, avg(daily_avg_sensible_cop) AS avg_sensible_cop FROM mart GROUP BY 1, 2")
EXCLUDED_HOURS_SQL = f"""WITH {READINGS}, {EVAPORATOR}
SELECT plant_id, fruit_type, hour_start,
  CASE WHEN w_compressor_kw IS NULL OR w_compressor_kw <= 0.01 THEN 'low_power'
       WHEN cop > 2.5 THEN 'cop_above_limit' ELSE 'cop_null' END AS reason,
  q_sensible_kw, w_compressor_kw, cop
FROM evap WHERE NOT (w_compressor_kw > 0.01 AND cop <= 2.5) OR cop IS NULL OR w_compressor_kw IS NULL"""
ROOM_HOURLY_CLIMATE_SQL = f"""WITH {READINGS}
SELECT plant_id, room_id, date_trunc('hour', datetime) AS hour_start, min(fruit_type) AS fruit_type,
  count(*) AS n_readings, avg(t_room) AS avg_t_room, avg(t_pulp) AS avg_t_pulp, avg(rh_room) AS avg_rh_room,
  sum(w_compressor_kw / 360.0) AS compressor_energy_kwh, avg(cooling_call) AS one_hour_duty_cycle_cooling,
  avg(humidifier_call) AS one_hour_duty_cycle_humidifier
FROM readings GROUP BY 1, 2, 3"""
