-- Compaction changes files and order, never content: the rows are the table's rows.
SELECT cluster_id, instance_id, is_driver, node_type, ts, cpu_user_percent, cpu_system_percent, cpu_wait_percent, mem_used_percent, mem_swap_percent, mem_available_bytes, network_sent_bytes, network_received_bytes, network_errors, network_drops, disk_used_percent, disk_io_time_ms, disk_ops_read, disk_ops_write, load_1m, load_5m, load_15m, paging_in, paging_out, process_count, inodes_used_percent FROM node_metrics
