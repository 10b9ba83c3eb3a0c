-- Per cluster live status from per-node peaks over the last thirty minutes.
WITH per_node AS (
  SELECT cluster_id, instance_id, MAX(ts) AS latest_ts, MAX(cpu_user_percent) AS u, MAX(cpu_system_percent) AS s,
         MAX(mem_used_percent) AS m
  FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 30 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00'
  GROUP BY 1, 2
), active AS (
  SELECT p.* FROM per_node p
  JOIN (SELECT cluster_id, MAX(latest_ts) AS mx FROM per_node GROUP BY 1) c USING (cluster_id)
  WHERE p.latest_ts > c.mx - INTERVAL 2 MINUTE
), agg AS (
  SELECT cluster_id, CAST(COUNT(*) AS INTEGER) AS node_count, MAX(latest_ts) AS last_seen,
    AVG(COALESCE(u, 0) + COALESCE(s, 0)) AS avg_cpu, MAX(COALESCE(u, 0) + COALESCE(s, 0)) AS max_cpu,
    AVG(m) AS avg_mem, MAX(m) AS max_mem
  FROM active GROUP BY 1
)
SELECT cluster_id, node_count, last_seen,
  CASE WHEN avg_cpu IS NULL OR avg_cpu = 0 THEN NULL ELSE CAST(printf('%.1f', avg_cpu) AS DOUBLE) END AS avg_cpu,
  CASE WHEN max_cpu IS NULL OR max_cpu = 0 THEN NULL ELSE CAST(printf('%.1f', max_cpu) AS DOUBLE) END AS max_cpu,
  CASE WHEN avg_mem IS NULL OR avg_mem = 0 THEN NULL ELSE CAST(printf('%.1f', avg_mem) AS DOUBLE) END AS avg_mem,
  CASE WHEN max_mem IS NULL OR max_mem = 0 THEN NULL ELSE CAST(printf('%.1f', max_mem) AS DOUBLE) END AS max_mem,
  epoch(TIMESTAMPTZ '2026-11-08 00:00:00+00') - epoch(last_seen) > 120 AS is_stale
FROM agg
