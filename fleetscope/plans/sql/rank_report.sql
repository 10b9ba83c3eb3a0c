-- Clusters of each report ranked by finding count or capped savings, then listing position.
WITH f AS (
  SELECT 'spark_config' AS report, cluster_id, CAST(NULL AS DOUBLE) AS capped FROM ({{spark_config_report}})
  UNION ALL SELECT 'cost', cluster_id, capped_savings FROM ({{cost_report}})
  UNION ALL SELECT 'autoscaling', cluster_id, capped_savings FROM ({{autoscaling_report}})
), per AS (
  SELECT report, cluster_id,
    CASE WHEN report = 'spark_config' THEN CAST(COUNT(*) AS DOUBLE) ELSE MAX(capped) END AS sort_value
  FROM f GROUP BY 1, 2
)
SELECT report, cluster_id, sort_value,
  CAST(ROW_NUMBER() OVER (PARTITION BY report ORDER BY sort_value DESC, list_pos, cluster_id) AS INTEGER) AS rank
FROM per JOIN clusters USING (cluster_id)
