-- Findings per report by severity and by class.
WITH f AS (
  SELECT 'spark_config' AS report, severity, impact AS cls FROM ({{spark_config_report}})
  UNION ALL SELECT 'cost', severity, category FROM ({{cost_report}})
  UNION ALL SELECT 'autoscaling', severity, issue_type FROM ({{autoscaling_report}})
)
SELECT report, 'severity' AS facet, severity AS value, COUNT(*) AS findings FROM f GROUP BY 1, 3
UNION ALL
SELECT report, 'class', cls, COUNT(*) FROM f GROUP BY 1, 3
