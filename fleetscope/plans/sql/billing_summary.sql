-- Total DBU and cost of the 30-day window with its first and last date.
WITH w AS (
  SELECT usage_date, usage_quantity FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
), t AS (
  SELECT CAST(COALESCE(SUM(CAST(usage_quantity AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_dbu,
         MIN(usage_date) AS first_date, MAX(usage_date) AS last_date
  FROM w
)
SELECT total_dbu,
       CAST(printf('%.2f', total_dbu * 0.15) AS DOUBLE) AS total_cost,
       COALESCE(first_date, DATE '2026-10-09') AS period_start,
       COALESCE(last_date, DATE '2026-11-08') AS period_end,
       'USD' AS currency
FROM t
