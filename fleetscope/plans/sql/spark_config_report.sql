-- Ten Spark configuration rules, one row per finding.
WITH c AS (
  SELECT cluster_id, autoscale, cluster_source, lower(COALESCE(spark_version, '')) AS version,
    spark_conf['spark.sql.adaptive.enabled'] AS aqe,
    spark_conf['spark.sql.adaptive.coalescePartitions.enabled'] AS coalesce_parts,
    spark_conf['spark.sql.adaptive.skewJoin.enabled'] AS skew,
    trim(spark_conf['spark.sql.shuffle.partitions']) AS parts_text,
    spark_conf['spark.sql.autoBroadcastJoinThreshold'] AS bcast,
    lower(trim(spark_conf['spark.driver.memory'])) AS dmem,
    lower(trim(spark_conf['spark.executor.memory'])) AS emem,
    spark_conf['spark.delta.autoOptimize.enabled'] AS delta_opt,
    spark_conf['spark.dynamicAllocation.enabled'] AS dyn
  FROM clusters
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts_text, '[+-]?[0-9]+') THEN TRY_CAST(parts_text AS DECIMAL(38, 0)) END AS parts,
    CASE WHEN regexp_full_match(dmem, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[gmk]?') THEN
      TRY_CAST(regexp_extract(dmem, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))', 1) AS DOUBLE)
      / CASE right(dmem, 1) WHEN 'g' THEN 1.0 WHEN 'm' THEN 1024.0 WHEN 'k' THEN 1048576.0 ELSE 1073741824.0 END
    END AS dgb,
    CASE WHEN regexp_full_match(emem, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[gmk]?') THEN
      TRY_CAST(regexp_extract(emem, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))', 1) AS DOUBLE)
      / CASE right(emem, 1) WHEN 'g' THEN 1.0 WHEN 'm' THEN 1024.0 WHEN 'k' THEN 1048576.0 ELSE 1073741824.0 END
    END AS egb
  FROM c
)
SELECT cluster_id, 'R7.1' AS rule_id, 'performance' AS impact, 'high' AS severity FROM p WHERE lower(aqe) = 'false'
UNION ALL SELECT cluster_id, 'R7.2', 'performance', 'medium' FROM p WHERE lower(coalesce_parts) = 'false'
UNION ALL SELECT cluster_id, 'R7.3', 'performance', 'medium' FROM p WHERE lower(skew) = 'false'
UNION ALL SELECT cluster_id, 'R7.4', 'performance', 'medium' FROM p WHERE parts > 2000
UNION ALL SELECT cluster_id, 'R7.5', 'performance', 'low' FROM p WHERE parts BETWEEN 1 AND 9
UNION ALL SELECT cluster_id, 'R7.6', 'performance', 'medium' FROM p WHERE bcast IN ('-1', '0')
UNION ALL SELECT cluster_id, 'R7.7', 'performance', 'low' FROM p
  WHERE NOT contains(version, 'photon') AND cluster_source IN ('SQL', 'UI', 'API')
UNION ALL SELECT cluster_id, 'R7.8', 'reliability', 'medium' FROM p WHERE dgb < egb * 0.5
UNION ALL SELECT cluster_id, 'R7.9', 'performance', 'low' FROM p WHERE lower(delta_opt) = 'false'
UNION ALL SELECT cluster_id, 'R7.10', 'cost', 'low' FROM p WHERE autoscale IS NULL AND lower(dyn) = 'false'
