-- The 50 clusters with the most window DBU, with cost, dates and names.
WITH per AS (
  SELECT usage_metadata.cluster_id AS cluster_id,
         CAST(COALESCE(SUM(CAST(usage_quantity AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_dbu,
         MIN(usage_date) AS first_date, MAX(usage_date) AS last_date
  FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
  GROUP BY 1
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_dbu DESC, cluster_id) AS INTEGER) AS rank FROM per
), names AS (
  SELECT cluster_id, arg_max(cluster_name, list_pos) AS cluster_name FROM clusters GROUP BY cluster_id
)
SELECT rank, ranked.cluster_id, names.cluster_name, total_dbu,
       CAST(printf('%.2f', total_dbu * 0.15) AS DOUBLE) AS cost, first_date, last_date
FROM ranked LEFT JOIN names USING (cluster_id)
WHERE rank <= 50
ORDER BY rank
