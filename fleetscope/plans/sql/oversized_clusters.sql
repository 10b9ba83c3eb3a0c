-- Clusters with 10+ workers and the saving from halving them.
WITH c AS (SELECT cluster_id, CAST((CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS INTEGER) AS workers FROM clusters),
k AS (SELECT *, CAST(greatest(2, workers // 2) AS INTEGER) AS recommended_workers FROM c WHERE workers >= 10)
SELECT cluster_id, workers, 50.0 AS efficiency_score, CAST((workers + 1) * 8 AS BIGINT) AS daily_dbu,
  recommended_workers, CAST((workers - recommended_workers) * 8 AS BIGINT) AS dbu_saved_per_day,
  CAST(printf('%.2f', (workers - recommended_workers) * 8 * 30 * 0.15) AS DOUBLE) AS usd_saved_per_month
FROM k
