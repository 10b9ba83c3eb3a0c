-- High and medium findings per report and cluster.
WITH f AS (
  SELECT 'spark_config' AS report, cluster_id, severity FROM ({{spark_config_report}})
  UNION ALL SELECT 'cost', cluster_id, severity FROM ({{cost_report}})
  UNION ALL SELECT 'autoscaling', cluster_id, severity FROM ({{autoscaling_report}})
)
SELECT report, cluster_id, CAST(COUNT(*) FILTER (WHERE severity = 'high') AS INTEGER) AS high_count,
  CAST(COUNT(*) FILTER (WHERE severity = 'medium') AS INTEGER) AS medium_count, CAST(COUNT(*) AS INTEGER) AS findings
FROM f GROUP BY 1, 2
