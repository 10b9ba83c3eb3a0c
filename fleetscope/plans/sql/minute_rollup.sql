-- Per cluster and UTC minute of the last hour: mean gauges, summed counters.
SELECT cluster_id, date_trunc('minute', ts) AS minute,
  AVG(disk_used_percent) AS avg_disk_used_percent, AVG(disk_io_time_ms) AS avg_disk_io_time_ms,
  AVG(load_1m) AS avg_load_1m, AVG(load_5m) AS avg_load_5m, AVG(load_15m) AS avg_load_15m,
  AVG(mem_swap_percent) AS avg_mem_swap_percent, AVG(inodes_used_percent) AS avg_inodes_used_percent,
  CAST(SUM(disk_ops_read) AS BIGINT) AS sum_disk_ops_read, CAST(SUM(disk_ops_write) AS BIGINT) AS sum_disk_ops_write,
  CAST(SUM(network_sent_bytes) AS BIGINT) AS sum_network_sent_bytes,
  CAST(SUM(network_received_bytes) AS BIGINT) AS sum_network_received_bytes,
  CAST(SUM(network_errors) AS BIGINT) AS sum_network_errors, CAST(SUM(network_drops) AS BIGINT) AS sum_network_drops,
  CAST(SUM(paging_in) AS BIGINT) AS sum_paging_in, CAST(SUM(paging_out) AS BIGINT) AS sum_paging_out,
  CAST(SUM(process_count) AS BIGINT) AS sum_process_count, COUNT(*) AS samples
FROM node_metrics WHERE ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 60 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00'
GROUP BY 1, 2
