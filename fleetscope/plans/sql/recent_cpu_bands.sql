-- Each node's last twelve samples in time order with banded CPU.
WITH r AS (
  SELECT cluster_id, instance_id, ts, COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) AS cpu,
    ROW_NUMBER() OVER (PARTITION BY cluster_id, instance_id ORDER BY ts DESC, is_driver ASC NULLS FIRST, node_type COLLATE "C" ASC NULLS FIRST, cpu_user_percent ASC NULLS FIRST, cpu_system_percent ASC NULLS FIRST, cpu_wait_percent ASC NULLS FIRST, mem_used_percent ASC NULLS FIRST, mem_swap_percent ASC NULLS FIRST, mem_available_bytes ASC NULLS FIRST, network_sent_bytes ASC NULLS FIRST, network_received_bytes ASC NULLS FIRST, network_errors ASC NULLS FIRST, network_drops ASC NULLS FIRST, disk_used_percent ASC NULLS FIRST, disk_io_time_ms ASC NULLS FIRST, disk_ops_read ASC NULLS FIRST, disk_ops_write ASC NULLS FIRST, load_1m ASC NULLS FIRST, load_5m ASC NULLS FIRST, load_15m ASC NULLS FIRST, paging_in ASC NULLS FIRST, paging_out ASC NULLS FIRST, process_count ASC NULLS FIRST, inodes_used_percent ASC NULLS FIRST) AS rn
  FROM node_metrics
), k AS (SELECT *, COUNT(*) OVER (PARTITION BY cluster_id, instance_id) AS kept FROM r WHERE rn <= 12)
SELECT cluster_id, instance_id, CAST(kept - rn + 1 AS INTEGER) AS seq, ts, cpu,
  CASE WHEN cpu > 80 THEN 4 WHEN cpu > 60 THEN 3 WHEN cpu > 40 THEN 2 WHEN cpu > 20 THEN 1 ELSE 0 END AS band
FROM k
