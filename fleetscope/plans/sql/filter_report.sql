-- Clusters of the cost report with a high-severity finding, with their capped savings.
SELECT cluster_id, MAX(capped_savings) AS capped_savings FROM ({{cost_report}})
WHERE severity = 'high' GROUP BY 1
