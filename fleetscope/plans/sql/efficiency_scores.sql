-- Efficiency score per daily row, driver included.
WITH s AS (
  SELECT cluster_id, metric_date,
    CASE WHEN (COALESCE(worker_count, 0) + 1) * COALESCE(uptime_hours, 0.0) > 0
         THEN least(100.0, COALESCE(actual_dbu, 0.0) / ((COALESCE(worker_count, 0) + 1) * COALESCE(uptime_hours, 0.0)) * 100.0)
         ELSE 0.0 END AS score
  FROM cluster_utilization
)
SELECT cluster_id, metric_date, score, score < 30 AS is_oversized, score < 50 AS is_underutilized FROM s
