-- Sizing and schedule advice rows with the segments used to filter them.
WITH c AS (SELECT cluster_id, cluster_name, state, autotermination_minutes AS tmo, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS w FROM clusters),
sized AS (SELECT cluster_id, w FROM c WHERE w >= 10),
sched AS (
  SELECT cluster_id, cluster_name,
    CASE WHEN COALESCE(tmo, 0) = 0 THEN 'R6.1' ELSE 'R6.2' END AS rule_id,
    CASE WHEN COALESCE(tmo, 0) = 0 THEN 120 ELSE tmo - 60 END AS idle
  FROM c WHERE state IN ('RUNNING', 'TERMINATED') AND w >= 2 AND (COALESCE(tmo, 0) = 0 OR tmo > 120)
)
SELECT 'oversized' AS source, cluster_id, 'size' AS segment_type,
  CASE WHEN w >= 20 THEN 'oversized' ELSE 'underutilized' END AS segment
FROM sized
UNION ALL
SELECT 'schedule', cluster_id, 'termination', CASE WHEN rule_id = 'R6.1' THEN 'none' ELSE 'configured' END FROM sched
UNION ALL
SELECT 'schedule', cluster_id, 'idle', CASE WHEN idle > 120 THEN 'high' WHEN idle >= 60 THEN 'medium' ELSE 'low' END
FROM sched
UNION ALL
SELECT 'schedule', cluster_id, 'name',
  CASE WHEN starts_with(lower(COALESCE(cluster_name, '')), 'dlt-') THEN 'dlt'
       WHEN starts_with(lower(COALESCE(cluster_name, '')), 'job-') THEN 'job' ELSE 'other' END
FROM sched
