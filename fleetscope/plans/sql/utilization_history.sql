-- Daily utilisation rows since 2026-10-09 with defaults.
SELECT cluster_id, cluster_name, metric_date, cluster_type,
  COALESCE(worker_count, 0) AS worker_count, COALESCE(potential_dbu_per_hour, 0.0) AS potential_dbu_per_hour,
  COALESCE(actual_dbu, 0.0) AS actual_dbu, COALESCE(uptime_hours, 0.0) AS uptime_hours,
  COALESCE(efficiency_score, 0.0) AS efficiency_score, job_run_count, unique_users,
  COALESCE(is_oversized, false) AS is_oversized, COALESCE(is_underutilized, false) AS is_underutilized
FROM cluster_utilization WHERE metric_date >= DATE '2026-10-09'
