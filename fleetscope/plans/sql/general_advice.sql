-- Five general rules, one row per finding.
WITH c AS (SELECT *, (1794096000000 - start_time) / 3600000.0 AS hours,
                  split_part(spark_version, '.', 1) AS major FROM clusters)
SELECT cluster_id, 'R2.1' AS rule_id, 'high' AS severity FROM c
  WHERE state = 'RUNNING' AND COALESCE(autotermination_minutes, 0) = 0
UNION ALL
SELECT cluster_id, 'R2.2', 'medium' FROM c WHERE autoscale IS NULL AND num_workers >= 10
UNION ALL
SELECT cluster_id, 'R2.3', CASE WHEN hours >= 72 THEN 'high' ELSE 'medium' END FROM c
  WHERE state = 'RUNNING' AND start_time IS NOT NULL AND start_time <> 0 AND hours > 24
UNION ALL
SELECT cluster_id, 'R2.4', 'low' FROM c
  WHERE autoscale IS NOT NULL AND autoscale.max_workers - autoscale.min_workers > 20
UNION ALL
SELECT cluster_id, 'R2.5', 'low' FROM c
  WHERE regexp_full_match(major, '[0-9]+') AND TRY_CAST(major AS DECIMAL(38, 0)) < 13
