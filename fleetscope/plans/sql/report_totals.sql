-- Per report: clusters flagged, findings, flagged clusters using the feature, mean capped savings.
WITH f AS (
  SELECT 'spark_config' AS report, cluster_id, CAST(NULL AS DOUBLE) AS capped FROM ({{spark_config_report}})
  UNION ALL SELECT 'cost', cluster_id, capped_savings FROM ({{cost_report}})
  UNION ALL SELECT 'autoscaling', cluster_id, capped_savings FROM ({{autoscaling_report}})
), per AS (
  SELECT report, cluster_id, COUNT(*) AS n, MAX(capped) AS capped FROM f GROUP BY 1, 2
), feat AS (
  SELECT cluster_id,
    COALESCE(contains(lower(spark_version), 'photon'), false) AS photon,
    COALESCE(aws_attributes.availability IN ('SPOT', 'SPOT_WITH_FALLBACK'), false)
      OR COALESCE(azure_attributes.availability IN ('SPOT_AZURE', 'SPOT_WITH_FALLBACK_AZURE'), false)
      OR COALESCE(gcp_attributes.use_preemptible_executors, false) AS spot,
    autoscale IS NOT NULL AS auto
  FROM clusters
)
SELECT report, COUNT(cluster_id) AS clusters, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS findings,
  COUNT(*) FILTER (WHERE CASE report WHEN 'spark_config' THEN photon WHEN 'cost' THEN spot ELSE auto END)
    AS feature_clusters,
  AVG(capped) AS avg_capped_savings
FROM (VALUES ('spark_config'), ('cost'), ('autoscaling')) AS r(report) LEFT JOIN per USING (report) LEFT JOIN feat USING (cluster_id) GROUP BY 1
