-- Inventory rows of clusters reporting in the last thirty minutes.
SELECT cluster_id, CASE WHEN cluster_name IS NULL OR cluster_name = '' THEN 'Unnamed Cluster' ELSE cluster_name END AS cluster_name,
  state
FROM clusters c
WHERE EXISTS (SELECT 1 FROM node_metrics m WHERE m.cluster_id = c.cluster_id
              AND m.ts > TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 30 MINUTE AND m.ts <= TIMESTAMPTZ '2026-11-08 00:00:00+00')
