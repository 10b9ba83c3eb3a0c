-- Running configurations shared by clusters of two or more users.
SELECT node_type_id, spark_version, CAST((CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS INTEGER) AS workers,
  COUNT(*) AS clusters,
  COUNT(DISTINCT NULLIF(creator_user_name, '')) AS creators,
  SUM((CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0 ELSE COALESCE(num_workers, 0) END) + 1.0) AS dbu_per_hour
FROM clusters
WHERE state = 'RUNNING' AND node_type_id IS NOT NULL AND spark_version IS NOT NULL
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT NULLIF(creator_user_name, '')) >= 2
