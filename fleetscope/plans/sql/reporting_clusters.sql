-- Clusters with a sample in the fifteen minutes up to the analysis instant.
SELECT DISTINCT cluster_id FROM node_metrics WHERE ts >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 15 MINUTE AND ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00'
