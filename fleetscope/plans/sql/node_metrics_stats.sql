-- Rows, clusters, oldest and newest sample and span in days of the telemetry table.
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT cluster_id) AS clusters, MIN(ts) AS oldest, MAX(ts) AS newest,
  CAST(floor((epoch(MAX(ts)) - epoch(MIN(ts))) / 86400.0 + 0.5) AS BIGINT) AS span_days
FROM node_metrics
