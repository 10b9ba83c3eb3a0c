-- Per cluster snapshot from each node's latest row within two minutes of the cluster's newest.
WITH r AS (
  SELECT cluster_id, instance_id, ts, is_driver, COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) AS cpu,
    COALESCE(mem_used_percent, 0) AS mem, COALESCE(load_1m, 0) AS load
  FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 30 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00'
), n AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY cluster_id, instance_id ORDER BY ts DESC, cpu DESC, mem DESC) AS rn
                 FROM r) t WHERE rn = 1
), a AS (
  SELECT n.* FROM n JOIN (SELECT cluster_id, MAX(ts) AS mx FROM n GROUP BY 1) c USING (cluster_id)
  WHERE n.ts >= c.mx - INTERVAL 2 MINUTE
)
SELECT cluster_id, CAST(COUNT(*) AS INTEGER) AS node_count, CAST(COUNT(*) FILTER (WHERE NOT is_driver) AS INTEGER) AS worker_count,
  bool_or(is_driver) AS has_driver, AVG(cpu) AS avg_cpu, MAX(cpu) AS max_cpu, AVG(mem) AS avg_mem, MAX(mem) AS max_mem,
  MAX(load) AS max_load_1m
FROM a GROUP BY 1
