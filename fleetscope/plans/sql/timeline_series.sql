-- Per cluster and timeline timestamp: mean CPU and memory (null as 0), summed network bytes.
WITH a AS (
  SELECT cluster_id, start_time, AVG(COALESCE(cpu_user_percent, 0)) AS u, AVG(COALESCE(cpu_system_percent, 0)) AS s,
    AVG(COALESCE(cpu_wait_percent, 0)) AS w, AVG(COALESCE(mem_used_percent, 0)) AS m,
    CAST(SUM(COALESCE(network_sent_bytes, 0)) AS BIGINT) AS net_sent,
    CAST(SUM(COALESCE(network_received_bytes, 0)) AS BIGINT) AS net_received
  FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 60 MINUTE GROUP BY 1, 2
)
SELECT cluster_id, start_time, CAST(printf('%.2f', u) AS DOUBLE) AS cpu_user, CAST(printf('%.2f', s) AS DOUBLE) AS cpu_system,
  CAST(printf('%.2f', w) AS DOUBLE) AS cpu_wait, CAST(printf('%.2f', u + s) AS DOUBLE) AS cpu_total,
  CAST(printf('%.2f', m) AS DOUBLE) AS mem_used, net_sent, net_received
FROM a
