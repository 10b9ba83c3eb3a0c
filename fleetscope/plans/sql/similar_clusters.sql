-- Large interactive clusters paired with the next one of the same node type and runtime.
WITH cand AS (
  SELECT cluster_id, list_pos, node_type_id, spark_version FROM clusters
  WHERE NOT COALESCE(cluster_source IN ('JOB', 'SQL', 'MODELS', 'PIPELINE', 'PIPELINE_MAINTENANCE'), false)
    AND (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) >= 4
), n AS (
  SELECT cluster_id, LEAD(cluster_id) OVER (PARTITION BY node_type_id, spark_version ORDER BY list_pos) AS target
  FROM cand
)
SELECT cluster_id AS source_cluster_id, target AS target_cluster_id, 2 AS job_count FROM n WHERE target IS NOT NULL
