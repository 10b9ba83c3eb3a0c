-- DBU per cluster and Monday-based week, with the previous calendar week.
WITH wk AS (
  SELECT usage_metadata.cluster_id AS cluster_id,
         CAST(date_trunc('week', usage_date) AS DATE) AS week,
         CAST(COALESCE(SUM(CAST(usage_quantity AS DECIMAL(38,12))), 0) AS DOUBLE) AS dbu
  FROM billing_usage
  WHERE usage_metadata.cluster_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cluster_id, a.week, a.dbu, COALESCE(b.dbu, 0.0) AS prev_dbu,
       CASE WHEN COALESCE(b.dbu, 0.0) > 0
            THEN CAST(printf('%.1f', (a.dbu - b.dbu) / b.dbu * 100.0) AS DOUBLE) END AS growth_pct
FROM wk a LEFT JOIN wk b ON a.cluster_id = b.cluster_id AND b.week = a.week - INTERVAL 7 DAY
