-- Each cluster's 50 newest normalised events.
WITH e AS (
  SELECT cluster_id,
    COALESCE(epoch_ms("timestamp"), TIMESTAMP '2026-11-08 00:00:00') AS event_time,
    COALESCE("type", 'UNKNOWN') AS "type", COALESCE(details, '{}') AS details
  FROM cluster_events
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cluster_id
            ORDER BY event_time DESC, "type" COLLATE "C", details COLLATE "C") AS rn
  FROM e
)
SELECT cluster_id, CAST(rn AS INTEGER) AS rn, event_time, "type", details,
       CAST(COUNT(*) OVER (PARTITION BY cluster_id) AS INTEGER) AS total_count
FROM r WHERE rn <= 50
