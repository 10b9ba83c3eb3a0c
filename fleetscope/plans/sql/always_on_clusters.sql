-- Always-on running clusters with monthly cost and savings.
WITH c AS (SELECT cluster_id, CAST((CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS INTEGER) AS workers FROM clusters
           WHERE state = 'RUNNING' AND COALESCE(autotermination_minutes, 0) = 0),
m AS (SELECT *, CAST(printf('%.2f', (workers + 1) * 24 * 30 * 0.15) AS DOUBLE) AS monthly_cost_usd FROM c WHERE workers >= 2)
SELECT cluster_id, workers, monthly_cost_usd,
  CAST(floor(monthly_cost_usd * 0.7 + 0.5) AS BIGINT) AS estimated_savings_usd, cluster_id AS target_cluster_id
FROM m
