-- Daily idle estimate from termination settings.
WITH c AS (SELECT cluster_id, autotermination_minutes AS tmo, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS w FROM clusters
           WHERE state IN ('RUNNING', 'TERMINATED'))
SELECT cluster_id,
  CASE WHEN COALESCE(tmo, 0) = 0 THEN 'R6.1' ELSE 'R6.2' END AS rule_id,
  CAST(CASE WHEN COALESCE(tmo, 0) = 0 THEN 120 ELSE tmo - 60 END AS INTEGER) AS idle_minutes_per_day,
  60 AS recommended_autotermination_minutes,
  [9, 10, 11, 14, 15, 16] AS peak_hours
FROM c WHERE w >= 2 AND (COALESCE(tmo, 0) = 0 OR tmo > 120)
