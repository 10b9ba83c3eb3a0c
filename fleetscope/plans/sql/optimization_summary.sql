-- Fleet-wide recommendation counts and monthly savings.
WITH c AS (SELECT state, COALESCE(autotermination_minutes, 0) = 0 AS no_term, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS w FROM clusters),
r AS (SELECT *,
        (CASE WHEN no_term THEN 1 ELSE 0 END) + (CASE WHEN w >= 10 THEN 1 ELSE 0 END) AS recs,
        (CASE WHEN no_term THEN (w + 1) * 2 * 0.15 * 30 ELSE 0.0 END)
        + (CASE WHEN w >= 10 THEN (w + 1) * 8 * 30 * 0.3 * 0.15 ELSE 0.0 END) AS usd
      FROM c)
SELECT COUNT(*) AS total_clusters,
  COALESCE(SUM(recs) FILTER (WHERE state = 'RUNNING'), 0)::BIGINT AS recommendations,
  COUNT(*) FILTER (WHERE state = 'RUNNING' AND w >= 10) AS underutilized,
  COUNT(*) FILTER (WHERE state = 'RUNNING' AND w >= 20) AS oversized,
  CAST(printf('%.2f', CAST(COALESCE(SUM(CAST(usd AS DECIMAL(38, 12))) FILTER (WHERE state = 'RUNNING'), 0) AS DOUBLE))
       AS DOUBLE) AS potential_savings_usd
FROM r
