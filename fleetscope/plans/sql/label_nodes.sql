-- Driver or numbered worker label per live node.
WITH latest AS (SELECT cluster_id, instance_id, is_driver, node_type, ts, cpu_user_percent, cpu_system_percent, cpu_wait_percent, mem_used_percent, mem_swap_percent, mem_available_bytes, network_sent_bytes, network_received_bytes, network_errors, network_drops, disk_used_percent, disk_io_time_ms, disk_ops_read, disk_ops_write, load_1m, load_5m, load_15m, paging_in, paging_out, process_count, inodes_used_percent FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY cluster_id, instance_id ORDER BY ts DESC, is_driver ASC NULLS FIRST, node_type COLLATE "C" ASC NULLS FIRST, cpu_user_percent ASC NULLS FIRST, cpu_system_percent ASC NULLS FIRST, cpu_wait_percent ASC NULLS FIRST, mem_used_percent ASC NULLS FIRST, mem_swap_percent ASC NULLS FIRST, mem_available_bytes ASC NULLS FIRST, network_sent_bytes ASC NULLS FIRST, network_received_bytes ASC NULLS FIRST, network_errors ASC NULLS FIRST, network_drops ASC NULLS FIRST, disk_used_percent ASC NULLS FIRST, disk_io_time_ms ASC NULLS FIRST, disk_ops_read ASC NULLS FIRST, disk_ops_write ASC NULLS FIRST, load_1m ASC NULLS FIRST, load_5m ASC NULLS FIRST, load_15m ASC NULLS FIRST, paging_in ASC NULLS FIRST, paging_out ASC NULLS FIRST, process_count ASC NULLS FIRST, inodes_used_percent ASC NULLS FIRST) AS rn FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 5 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00') t WHERE rn = 1)
SELECT cluster_id, instance_id,
  CASE WHEN is_driver THEN 'Driver'
       ELSE 'Worker ' || CAST(ROW_NUMBER() OVER (PARTITION BY cluster_id, is_driver ORDER BY instance_id COLLATE "C") AS VARCHAR)
  END AS label
FROM latest
