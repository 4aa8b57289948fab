"""DuckDB SQL stating what the lot jobs return."""

LOTS = """
lots AS (
  SELECT DISTINCT plant_id, batch_id, fruit_type, quality_grade, arrival_ts, first_dispatch_ts, final_dispatch_ts,
    CASE WHEN isnan(mass_kg_initial) THEN NULL ELSE mass_kg_initial END AS mass_kg_initial,
    CASE WHEN isnan(mass_kg_remaining) THEN NULL ELSE mass_kg_remaining END AS mass_kg_remaining,
    CASE WHEN isnan(tunnel_exit_temp_c) THEN NULL ELSE tunnel_exit_temp_c END AS tunnel_exit_temp_c
  FROM batches
)"""

SUMMARY = """
summary AS (
  SELECT plant_id, fruit_type, batch_id, quality_grade, CAST(arrival_ts AS DATE) AS arrival_date,
    (epoch(final_dispatch_ts) - epoch(arrival_ts)) // 60 / 60.0 AS residence_hours_floor,
    trunc((epoch(final_dispatch_ts) - epoch(arrival_ts)) / 60) / 60.0 AS residence_hours,
    mass_kg_initial, mass_kg_initial - mass_kg_remaining AS weight_loss_kg,
    CASE WHEN mass_kg_initial <> 0 THEN (mass_kg_initial - mass_kg_remaining) / mass_kg_initial * 100 END AS weight_loss_pct,
    tunnel_exit_temp_c
  FROM lots WHERE final_dispatch_ts IS NOT NULL
)"""

MART = """
mart AS (
  SELECT plant_id, fruit_type, quality_grade, CAST(date_trunc('month', arrival_date) AS DATE) AS month,
    count(*) AS batch_count, sum(mass_kg_initial) AS total_mass_kg, avg(weight_loss_pct) AS avg_weight_loss_pct,
    avg(residence_hours) AS avg_residence_hours, avg(tunnel_exit_temp_c) AS avg_tunnel_exit_temp_c
  FROM summary GROUP BY 1, 2, 3, 4
)"""

STAGED_BATCHES_SQL = f"WITH {LOTS} SELECT plant_id, batch_id, fruit_type, quality_grade, arrival_ts, first_dispatch_ts, final_dispatch_ts, mass_kg_initial, mass_kg_remaining, tunnel_exit_temp_c FROM lots"
BATCH_SUMMARY_SQL = f"WITH {LOTS}, {SUMMARY} SELECT * EXCLUDE (residence_hours_floor) FROM summary"
BATCH_QUALITY_SQL = f"WITH {LOTS}, {SUMMARY}, {MART} SELECT * FROM mart"
MONTHLY_THROUGHPUT_SQL = f"WITH {LOTS}, {SUMMARY}, {MART} SELECT fruit_type, month, sum(total_mass_kg) AS total_mass_kg FROM mart GROUP BY 1, 2"
GRADE_SHARE_SQL = f"""WITH {LOTS}, {SUMMARY}, {MART}, g AS (SELECT quality_grade, sum(batch_count) AS batch_count FROM mart GROUP BY 1)
SELECT quality_grade, CAST(batch_count AS BIGINT) AS batch_count, batch_count / sum(batch_count) OVER () AS share FROM g"""
LOT_EVENT_STAGING_SQL = """SELECT DISTINCT plant_id, "timestamp", event_type, batch_id,
  CASE WHEN isnan(mass_kg) THEN NULL ELSE mass_kg END AS mass_kg, fruit_type, quality_grade,
  CASE WHEN isnan(tunnel_exit_temp_c) THEN NULL ELSE tunnel_exit_temp_c END AS tunnel_exit_temp_c,
  CAST("timestamp" AS DATE) AS event_date FROM lot_events"""
