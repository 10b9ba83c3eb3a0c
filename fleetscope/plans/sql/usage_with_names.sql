-- Windowed billing records with the cluster's name.
WITH w AS (
  SELECT record_id, usage_metadata.cluster_id AS cluster_id, usage_date, usage_quantity
  FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
), names AS (
  SELECT cluster_id, arg_max(cluster_name, list_pos) AS cluster_name FROM clusters GROUP BY cluster_id
)
SELECT w.record_id, w.cluster_id, names.cluster_name, w.usage_date, w.usage_quantity
FROM w LEFT JOIN names USING (cluster_id)
