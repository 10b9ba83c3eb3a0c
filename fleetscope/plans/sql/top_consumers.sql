-- The ten clusters with the most window DBU, cost and share of the window total.
WITH per AS (
  SELECT usage_metadata.cluster_id AS cluster_id,
         COALESCE(SUM(CAST(usage_quantity AS DECIMAL(38,12))), 0) AS dbu
  FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
  GROUP BY 1
), grand AS (
  SELECT CAST(SUM(dbu) AS DOUBLE) AS g FROM per
), ranked AS (
  SELECT cluster_id, CAST(dbu AS DOUBLE) AS total_dbu,
         CAST(ROW_NUMBER() OVER (ORDER BY dbu DESC, cluster_id) AS INTEGER) AS rank
  FROM per
), names AS (
  SELECT cluster_id, arg_max(cluster_name, list_pos) AS cluster_name FROM clusters GROUP BY cluster_id
)
SELECT rank, ranked.cluster_id, names.cluster_name, total_dbu,
       CAST(printf('%.2f', total_dbu * 0.15) AS DOUBLE) AS cost,
       CASE WHEN g > 0 THEN CAST(printf('%.1f', total_dbu / g * 100.0) AS DOUBLE) ELSE 0.0 END AS percentage
FROM ranked CROSS JOIN grand LEFT JOIN names USING (cluster_id)
WHERE rank <= 10
ORDER BY rank
