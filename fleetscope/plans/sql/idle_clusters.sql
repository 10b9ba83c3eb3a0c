-- Running clusters idle 30+ whole minutes before 2026-11-08 00:00 UTC, with wasted DBU.
WITH r AS (
  SELECT cluster_id, cluster_name, autotermination_minutes, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0 ELSE COALESCE(num_workers, 0) END) AS wf,
    CASE WHEN last_activity_time IS NOT NULL AND last_activity_time <> 0 THEN last_activity_time
         WHEN start_time IS NOT NULL AND start_time <> 0 THEN start_time END AS last_ms
  FROM clusters WHERE state = 'RUNNING'
), m AS (
  SELECT *, CAST(floor((1794096000000 - last_ms) / 60000.0) AS BIGINT) AS idle_minutes FROM r WHERE last_ms IS NOT NULL
)
SELECT cluster_id,
  CASE WHEN cluster_name IS NULL OR cluster_name = '' THEN 'Unnamed Cluster' ELSE cluster_name END AS cluster_name,
  idle_minutes,
  CAST(printf('%.2f', (wf + 1.0) * idle_minutes / 60.0) AS DOUBLE) AS wasted_dbu,
  CASE WHEN COALESCE(autotermination_minutes, 0) = 0 THEN 'enable_auto_termination' ELSE 'stop' END AS action
FROM m WHERE idle_minutes >= 30
