-- One headline row: clusters and nodes in live status, mean cluster CPU, alert count.
WITH per_node AS (
  SELECT cluster_id, instance_id, MAX(ts) AS latest_ts, MAX(cpu_user_percent) AS u, MAX(cpu_system_percent) AS s
  FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 30 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00' GROUP BY 1, 2
), active AS (
  SELECT p.* FROM per_node p JOIN (SELECT cluster_id, MAX(latest_ts) AS mx FROM per_node GROUP BY 1) c USING (cluster_id)
  WHERE p.latest_ts > c.mx - INTERVAL 2 MINUTE
), status AS (
  SELECT cluster_id, COUNT(*) AS node_count, AVG(COALESCE(u, 0) + COALESCE(s, 0)) AS a FROM active GROUP BY 1
), st AS (
  SELECT cluster_id, node_count, CASE WHEN a IS NULL OR a = 0 THEN NULL ELSE CAST(printf('%.1f', a) AS DOUBLE) END AS avg_cpu
  FROM status
), latest AS (SELECT cluster_id, instance_id, is_driver, node_type, ts, cpu_user_percent, cpu_system_percent, cpu_wait_percent, mem_used_percent, mem_swap_percent, mem_available_bytes, network_sent_bytes, network_received_bytes, network_errors, network_drops, disk_used_percent, disk_io_time_ms, disk_ops_read, disk_ops_write, load_1m, load_5m, load_15m, paging_in, paging_out, process_count, inodes_used_percent FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY cluster_id, instance_id ORDER BY ts DESC, is_driver ASC NULLS FIRST, node_type COLLATE "C" ASC NULLS FIRST, cpu_user_percent ASC NULLS FIRST, cpu_system_percent ASC NULLS FIRST, cpu_wait_percent ASC NULLS FIRST, mem_used_percent ASC NULLS FIRST, mem_swap_percent ASC NULLS FIRST, mem_available_bytes ASC NULLS FIRST, network_sent_bytes ASC NULLS FIRST, network_received_bytes ASC NULLS FIRST, network_errors ASC NULLS FIRST, network_drops ASC NULLS FIRST, disk_used_percent ASC NULLS FIRST, disk_io_time_ms ASC NULLS FIRST, disk_ops_read ASC NULLS FIRST, disk_ops_write ASC NULLS FIRST, load_1m ASC NULLS FIRST, load_5m ASC NULLS FIRST, load_15m ASC NULLS FIRST, paging_in ASC NULLS FIRST, paging_out ASC NULLS FIRST, process_count ASC NULLS FIRST, inodes_used_percent ASC NULLS FIRST) AS rn FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 5 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00') t WHERE rn = 1), alerts AS (
  SELECT 1 FROM latest WHERE COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) > 80
  UNION ALL SELECT 1 FROM latest WHERE mem_used_percent > 90
  UNION ALL SELECT 1 FROM latest WHERE disk_used_percent > 90
)
SELECT (SELECT COUNT(*) FROM st) AS clusters, (SELECT CAST(COALESCE(SUM(node_count), 0) AS BIGINT) FROM st) AS nodes,
  (SELECT AVG(COALESCE(avg_cpu, 0.0)) FROM st) AS avg_cpu, (SELECT COUNT(*) FROM alerts) AS alerts
