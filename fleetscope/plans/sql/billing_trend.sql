-- DBU and cost per usage date of the window.
WITH d AS (
  SELECT usage_date,
         CAST(COALESCE(SUM(CAST(usage_quantity AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_dbu
  FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
  GROUP BY usage_date
)
SELECT usage_date, total_dbu, CAST(printf('%.2f', total_dbu * 0.15) AS DOUBLE) AS cost
FROM d ORDER BY usage_date
