-- Cluster events with defaults for missing time, type and details.
SELECT cluster_id,
  COALESCE(epoch_ms("timestamp"), TIMESTAMP '2026-11-08 00:00:00') AS event_time,
  COALESCE("type", 'UNKNOWN') AS "type",
  COALESCE(details, '{}') AS details
FROM cluster_events
