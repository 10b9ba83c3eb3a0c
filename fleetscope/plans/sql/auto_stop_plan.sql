-- Running clusters to stop: no node busy for thirty minutes; silent ones stay unknown.
WITH s AS (
  SELECT cluster_id, MAX(ts) AS last_seen, MIN(ts) AS first_seen,
    MAX(ts) FILTER (WHERE COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) >= 10) AS last_busy
  FROM activity_metrics WHERE ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00' GROUP BY cluster_id
), t AS (
  SELECT cluster_id, last_seen, COALESCE(last_busy, first_seen) AS idle_since,
    CAST(floor(epoch(TIMESTAMPTZ '2026-11-08 00:00:00+00' - COALESCE(last_busy, first_seen)) / 60) AS BIGINT) AS idle_minutes
  FROM s WHERE cluster_id IN (SELECT cluster_id FROM clusters WHERE state = 'RUNNING')
)
SELECT *, CASE WHEN last_seen < TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 120 SECOND THEN 'unknown'
  WHEN idle_minutes >= 30 THEN 'stop' ELSE 'keep' END AS action FROM t
