-- Ordered, capped job-compute advice: consolidation, always-on, then similar pairs.
WITH c AS (
  SELECT cluster_id, list_pos, state,
    CASE WHEN creator_user_name IS NULL OR creator_user_name = '' THEN 'unknown' ELSE creator_user_name END AS creator
  FROM clusters
), g AS (
  SELECT creator, MIN(list_pos) AS first_pos, COUNT(*) FILTER (WHERE state = 'RUNNING') AS nr,
         COUNT(*) FILTER (WHERE state = 'TERMINATED') AS nt
  FROM c GROUP BY creator HAVING COUNT(*) >= 3
), rr AS (
  SELECT creator, cluster_id, ROW_NUMBER() OVER (PARTITION BY creator ORDER BY list_pos) AS rn FROM c WHERE state = 'RUNNING'
), tt AS (
  SELECT creator, cluster_id, ROW_NUMBER() OVER (PARTITION BY creator ORDER BY list_pos) AS rn FROM c WHERE state = 'TERMINATED'
), uc AS (
  SELECT g.first_pos,
    CASE WHEN nr >= 2 THEN r1.cluster_id ELSE t1.cluster_id END AS source_cluster_id,
    CASE WHEN nr >= 2 THEN r2.cluster_id ELSE r1.cluster_id END AS target_cluster_id,
    CASE WHEN nr >= 2 THEN nr ELSE nt END AS job_count
  FROM g
  LEFT JOIN rr r1 ON r1.creator = g.creator AND r1.rn = 1
  LEFT JOIN rr r2 ON r2.creator = g.creator AND r2.rn = 2
  LEFT JOIN tt t1 ON t1.creator = g.creator AND t1.rn = 1
  WHERE nr >= 2 OR (nr = 1 AND nt >= 1)
), cons AS (
  SELECT 1 AS part, first_pos AS ord, 'consolidate' AS kind, source_cluster_id, target_cluster_id, job_count
  FROM uc ORDER BY first_pos LIMIT 5
), ao AS (
  SELECT 2 AS part, list_pos AS ord, 'always_on' AS kind, cluster_id AS source_cluster_id,
         cluster_id AS target_cluster_id, 1 AS job_count
  FROM clusters
  WHERE state = 'RUNNING' AND COALESCE(autotermination_minutes, 0) = 0 AND (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) >= 2
  ORDER BY list_pos LIMIT 3
), head AS (
  SELECT * FROM cons UNION ALL SELECT * FROM ao
), cand AS (
  SELECT cluster_id, list_pos, node_type_id, spark_version FROM clusters
  WHERE NOT COALESCE(cluster_source IN ('JOB', 'SQL', 'MODELS', 'PIPELINE', 'PIPELINE_MAINTENANCE'), false)
    AND (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) >= 4
), first6 AS (
  SELECT cluster_id FROM cand ORDER BY list_pos LIMIT 6
), pairs AS (
  SELECT cluster_id, list_pos,
         LEAD(cluster_id) OVER (PARTITION BY node_type_id, spark_version ORDER BY list_pos) AS target
  FROM cand
), sim AS (
  SELECT 3 AS part, list_pos AS ord, 'similar' AS kind, cluster_id AS source_cluster_id,
         target AS target_cluster_id, 2 AS job_count
  FROM pairs
  WHERE target IS NOT NULL AND cluster_id IN (SELECT cluster_id FROM first6)
    AND (SELECT COUNT(*) FROM head) < 5
), allrows AS (
  SELECT * FROM head UNION ALL SELECT * FROM sim
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY part, ord) AS position FROM allrows
)
SELECT CAST(position AS INTEGER) AS position, kind, source_cluster_id, target_cluster_id,
       CAST(job_count AS INTEGER) AS job_count
FROM numbered WHERE position <= 8 ORDER BY position
