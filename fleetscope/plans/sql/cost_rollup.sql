-- Window DBU and cost by creator, cluster type and team tag, plus the total.
WITH w AS (
  SELECT usage_metadata.cluster_id AS cluster_id, usage_quantity AS q
  FROM billing_usage
  WHERE usage_date >= DATE '2026-10-09' AND usage_metadata.cluster_id IS NOT NULL
), c AS (
  SELECT cluster_id, creator_user_name AS creator,
         CASE WHEN cluster_source IN ('JOB', 'SQL', 'MODELS') THEN cluster_source
              WHEN cluster_source IN ('PIPELINE', 'PIPELINE_MAINTENANCE') THEN 'PIPELINE'
              ELSE 'INTERACTIVE' END AS cluster_type,
         custom_tags['team'] AS team
  FROM clusters
), j AS (
  SELECT w.q, c.creator, c.cluster_type, c.team FROM w LEFT JOIN c USING (cluster_id)
), r AS (
  SELECT 'creator' AS dimension, creator AS value, SUM(CAST(q AS DECIMAL(38,12))) AS s FROM j GROUP BY creator
  UNION ALL
  SELECT 'cluster_type', cluster_type, SUM(CAST(q AS DECIMAL(38,12))) FROM j GROUP BY cluster_type
  UNION ALL
  SELECT 'team', team, SUM(CAST(q AS DECIMAL(38,12))) FROM j GROUP BY team
  UNION ALL
  SELECT 'total', NULL, SUM(CAST(q AS DECIMAL(38,12))) FROM j
)
SELECT dimension, value, CAST(COALESCE(s, 0) AS DOUBLE) AS total_dbu,
       CAST(printf('%.2f', CAST(COALESCE(s, 0) AS DOUBLE) * 0.15) AS DOUBLE) AS cost
FROM r
