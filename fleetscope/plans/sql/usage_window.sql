-- Cluster billing records of the 30 days before 2026-11-08 (inclusive).
SELECT record_id, usage_metadata.cluster_id AS cluster_id, usage_date, usage_quantity
FROM billing_usage
WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
