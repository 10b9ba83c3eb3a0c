-- Nine cost rules with savings percent and a per-cluster total capped at 90.
WITH c AS (
  SELECT cluster_id, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS w, (CASE WHEN cluster_source IN ('JOB','SQL','MODELS') THEN cluster_source WHEN cluster_source IN ('PIPELINE','PIPELINE_MAINTENANCE') THEN 'PIPELINE' ELSE 'INTERACTIVE' END) AS ctype, (CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure' WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'unknown' END) AS cloud, autoscale,
    aws_attributes.availability AS aws_av, aws_attributes.first_on_demand AS fod,
    aws_attributes.ebs_volume_type AS ebs, azure_attributes.availability AS az_av,
    gcp_attributes.use_preemptible_executors AS preempt, lower(COALESCE(node_type_id, '')) AS node
  FROM clusters
), e AS (
  SELECT *, w >= 2 AND ctype IN ('INTERACTIVE', 'JOB') AS eligible,
    COALESCE(aws_av IN ('SPOT', 'SPOT_WITH_FALLBACK'), false) AS aws_spot FROM c
), f AS (
  SELECT cluster_id, 'R8.1' AS rule_id, 'spot_instances' AS category, 'high' AS severity, 60 AS savings_percent FROM e
    WHERE cloud = 'aws' AND eligible AND NOT aws_spot
  UNION ALL SELECT cluster_id, 'R8.2', 'spot_instances', 'medium', 30 FROM e
    WHERE cloud = 'aws' AND aws_spot AND w > 0 AND fod / (w + 1.0) > 0.5
  UNION ALL SELECT cluster_id, 'R8.3', 'storage', 'low', 15 FROM e
    WHERE cloud = 'aws' AND ctype = 'JOB' AND ebs = 'GENERAL_PURPOSE_SSD'
  UNION ALL SELECT cluster_id, 'R8.4', 'spot_instances', 'high', 60 FROM e
    WHERE cloud = 'azure' AND eligible AND NOT COALESCE(az_av IN ('SPOT_AZURE', 'SPOT_WITH_FALLBACK_AZURE'), false)
  UNION ALL SELECT cluster_id, 'R8.5', 'spot_instances', 'high', 60 FROM e
    WHERE cloud = 'gcp' AND eligible AND NOT COALESCE(preempt, false)
  UNION ALL SELECT cluster_id, 'R8.6', 'node_type', 'high', 70 FROM e
    WHERE ctype <> 'MODELS' AND (contains(node, 'p3') OR contains(node, 'p4') OR contains(node, 'g4')
      OR contains(node, 'g5') OR contains(node, 'gpu') OR contains(node, 'a10') OR contains(node, 'v100')
      OR contains(node, 'a100') OR contains(node, 't4'))
  UNION ALL SELECT cluster_id, 'R8.7', 'node_type', 'medium', 20 FROM e
    WHERE w <= 2 AND (contains(node, '12xlarge') OR contains(node, '16xlarge') OR contains(node, '24xlarge')
      OR contains(node, 'metal'))
  UNION ALL SELECT cluster_id, 'R8.8', 'autoscaling', 'medium', 25 FROM e
    WHERE autoscale IS NOT NULL AND autoscale.max_workers - autoscale.min_workers > 20 AND autoscale.min_workers > 5
  UNION ALL SELECT cluster_id, 'R8.9', 'autoscaling', 'medium', 30 FROM e WHERE autoscale IS NULL AND w >= 4
)
SELECT cluster_id, rule_id, category, severity, CAST(savings_percent AS INTEGER) AS savings_percent,
  CAST(least(90, SUM(savings_percent) OVER (PARTITION BY cluster_id)) AS INTEGER) AS capped_savings
FROM f
