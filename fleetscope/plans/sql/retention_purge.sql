-- Rows older than seven days before the analysis instant are removed; the rest are kept.
SELECT COUNT(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 7 DAY) AS rows_removed,
       COUNT(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 7 DAY) AS rows_kept
FROM node_metrics
