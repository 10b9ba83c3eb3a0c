-- First day on which a team's running DBU of a month exceeds its total of the month before.
WITH u AS (
  SELECT c.custom_tags['team'] AS team, usage_date, CAST(usage_quantity AS DECIMAL(38, 12)) AS dbu
  FROM billing_usage b LEFT JOIN (SELECT cluster_id, custom_tags FROM clusters) c ON b.usage_metadata.cluster_id = c.cluster_id
  WHERE b.usage_metadata.cluster_id IS NOT NULL
), d AS (
  SELECT team, CAST(date_trunc('month', usage_date) AS DATE) AS month, usage_date, SUM(dbu) AS dbu FROM u GROUP BY ALL
), r AS (
  SELECT *, SUM(dbu) OVER (PARTITION BY team, month ORDER BY usage_date) AS to_date FROM d
), m AS (
  SELECT team, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, SUM(dbu) AS budget FROM d GROUP BY 1, 2
)
SELECT r.team, r.month, MIN(usage_date) AS exceeded_on, CAST(arg_min(to_date, usage_date) AS DOUBLE) AS dbu_to_date,
  CAST(ANY_VALUE(budget) AS DOUBLE) AS budget_dbu
FROM r JOIN m ON r.team IS NOT DISTINCT FROM m.team AND r.month = m.month
WHERE budget > 0 AND to_date > budget GROUP BY 1, 2
