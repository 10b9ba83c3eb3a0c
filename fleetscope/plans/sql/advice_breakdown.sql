-- Clusters by worker category, job-compute recommendations by target and reason.
WITH p(cloud, rank, category, fragments) AS (VALUES
  ('aws', 1, 'memory_optimized', 'r5|r6i|r6g|r7i|r7g|x1|x2'), ('aws', 2, 'compute_optimized', 'c5|c6i|c6g|c7i|c7g'),
  ('aws', 3, 'general_purpose', 'm5|m6i|m6g|m7i|m7g'), ('aws', 4, 'gpu', 'p3|p4|p5|g4|g5|g6'), ('aws', 5, 'storage_optimized', 'i3|i4i|d2|d3|h1'),
  ('azure', 1, 'memory_optimized', 'standard_(e|m)'), ('azure', 2, 'compute_optimized', 'standard_f'), ('azure', 3, 'general_purpose', 'standard_(d|a)'),
  ('azure', 4, 'gpu', 'standard_(nc|nd|nv)'), ('azure', 5, 'storage_optimized', 'standard_l'),
  ('gcp', 1, 'memory_optimized', 'n2-highmem|n2d-highmem|m1-|m2-|m3-'), ('gcp', 2, 'compute_optimized', 'c2-|c2d-|c3-|h3-'),
  ('gcp', 3, 'general_purpose', 'n1-|n2-standard|n2d-standard|e2-'), ('gcp', 4, 'gpu', 'a2-|g2-'), ('gcp', 5, 'storage_optimized', 'n2-')
), c AS (
  SELECT cluster_id, list_pos, lower(node_type_id) AS t, CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure'
    WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'aws' END AS cloud FROM clusters
), w AS (
  SELECT c.list_pos, arg_min(category, rank) AS category FROM c LEFT JOIN p ON c.cloud = p.cloud AND regexp_matches(t, fragments) GROUP BY 1
), s AS (
  SELECT 'existing' AS target, CASE WHEN (SELECT ANY_VALUE(state) FROM clusters k WHERE k.cluster_id = source_cluster_id) = 'TERMINATED' THEN 'consolidation' END AS reason
  FROM ({{user_consolidation}})
  UNION ALL SELECT 'serverless', 'no-autoterminate' FROM ({{always_on_clusters}})
  UNION ALL SELECT 'existing', 'similar' FROM ({{similar_clusters}})
)
SELECT 'worker_category' AS facet, COALESCE(category, 'unknown') AS value, COUNT(*) AS rows FROM w GROUP BY 2
UNION ALL SELECT 'target', target, COUNT(*) FROM s GROUP BY 2
UNION ALL SELECT 'reason', reason, COUNT(*) FROM s WHERE reason IS NOT NULL GROUP BY 2
