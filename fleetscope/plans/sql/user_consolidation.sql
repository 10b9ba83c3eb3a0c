-- Per creator with 3+ clusters, a source and target cluster to consolidate.
WITH c AS (
  SELECT cluster_id, list_pos, state,
    CASE WHEN creator_user_name IS NULL OR creator_user_name = '' THEN 'unknown' ELSE creator_user_name END AS creator
  FROM clusters
), g AS (
  SELECT creator, COUNT(*) FILTER (WHERE state = 'RUNNING') AS nr, COUNT(*) FILTER (WHERE state = 'TERMINATED') AS nt
  FROM c GROUP BY creator HAVING COUNT(*) >= 3
), rr AS (
  SELECT creator, cluster_id, ROW_NUMBER() OVER (PARTITION BY creator ORDER BY list_pos) AS rn FROM c WHERE state = 'RUNNING'
), tt AS (
  SELECT creator, cluster_id, ROW_NUMBER() OVER (PARTITION BY creator ORDER BY list_pos) AS rn FROM c WHERE state = 'TERMINATED'
)
SELECT g.creator,
  CASE WHEN nr >= 2 THEN r1.cluster_id ELSE t1.cluster_id END AS source_cluster_id,
  CASE WHEN nr >= 2 THEN r2.cluster_id ELSE r1.cluster_id END AS target_cluster_id,
  CAST(CASE WHEN nr >= 2 THEN nr ELSE nt END AS INTEGER) AS job_count
FROM g
LEFT JOIN rr r1 ON r1.creator = g.creator AND r1.rn = 1
LEFT JOIN rr r2 ON r2.creator = g.creator AND r2.rn = 2
LEFT JOIN tt t1 ON t1.creator = g.creator AND t1.rn = 1
WHERE nr >= 2 OR (nr = 1 AND nt >= 1)
