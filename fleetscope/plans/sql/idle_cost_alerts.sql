-- The ten idle running clusters wasting the most money.
WITH r AS (
  SELECT cluster_id, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0 ELSE COALESCE(num_workers, 0) END) AS wf,
    CASE WHEN last_activity_time IS NOT NULL AND last_activity_time <> 0 THEN last_activity_time
         WHEN start_time IS NOT NULL AND start_time <> 0 THEN start_time END AS last_ms
  FROM clusters WHERE state = 'RUNNING'
), m AS (
  SELECT *, CAST(floor((1794096000000 - last_ms) / 60000.0) AS BIGINT) AS idle_minutes FROM r WHERE last_ms IS NOT NULL
), w AS (
  SELECT cluster_id, idle_minutes,
    CAST(printf('%.2f', CAST(printf('%.2f', (wf + 1.0) * idle_minutes / 60.0) AS DOUBLE) * 0.15) AS DOUBLE) AS wasted_usd
  FROM m WHERE idle_minutes >= 30
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY wasted_usd DESC, cluster_id) AS INTEGER) AS rank, cluster_id, idle_minutes, wasted_usd
FROM w ORDER BY rank LIMIT 10
