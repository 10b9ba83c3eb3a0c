-- Nodes at each cluster's latest timeline timestamp of the last hour.
WITH w AS (SELECT * FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 60 MINUTE)
SELECT w.cluster_id, w.start_time, COALESCE(instance_id, 'unknown') AS instance_id, COALESCE(driver, false) AS driver,
  COALESCE(node_type, 'unknown') AS node_type,
  CAST(printf('%.2f', COALESCE(cpu_user_percent, 0.0)) AS DOUBLE) AS cpu_user,
  CAST(printf('%.2f', COALESCE(cpu_system_percent, 0.0)) AS DOUBLE) AS cpu_system,
  CAST(printf('%.2f', COALESCE(cpu_wait_percent, 0.0)) AS DOUBLE) AS cpu_wait,
  CAST(printf('%.2f', COALESCE(mem_used_percent, 0.0)) AS DOUBLE) AS mem_used
FROM w JOIN (SELECT cluster_id, MAX(start_time) AS mx FROM w GROUP BY 1) c
  ON w.cluster_id = c.cluster_id AND w.start_time = c.mx
