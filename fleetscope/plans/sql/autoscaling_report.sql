-- Eight autoscaling rules with savings percent and a per-cluster total capped at 80.
WITH c AS (
  SELECT cluster_id, autoscale IS NOT NULL AS auto, COALESCE(autoscale.min_workers, 0) AS lo,
    COALESCE(autoscale.max_workers, 0) AS hi, (CASE WHEN autoscale IS NOT NULL THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2 ELSE COALESCE(num_workers, 0) END) AS w, (CASE WHEN cluster_source IN ('JOB','SQL','MODELS') THEN cluster_source WHEN cluster_source IN ('PIPELINE','PIPELINE_MAINTENANCE') THEN 'PIPELINE' ELSE 'INTERACTIVE' END) AS ctype,
    COALESCE(autotermination_minutes, 0) = 0 AS no_term
  FROM clusters
), e AS (
  SELECT *, hi - lo AS rng, CASE WHEN lo <> 0 THEN hi / lo END AS ratio FROM c
), f AS (
  SELECT cluster_id, 'R9.1' AS rule_id, 'wide_range' AS issue_type, 'medium' AS severity, 20.0 AS savings_percent
    FROM e WHERE auto AND ratio >= 5 AND rng >= 10
  UNION ALL SELECT cluster_id, 'R9.2', 'narrow_range', 'low', 5.0 FROM e WHERE auto AND rng <= 2 AND lo >= 4
  UNION ALL SELECT cluster_id, 'R9.3', 'high_minimum', CASE WHEN lo >= 16 THEN 'high' ELSE 'medium' END,
    CAST(printf('%.1f', (lo - 2) / lo * 50.0) AS DOUBLE) FROM e WHERE auto AND lo >= 8
  UNION ALL SELECT cluster_id, 'R9.4', 'high_minimum', 'low', 15.0 FROM e
    WHERE auto AND lo >= 4 AND lo < 8 AND ctype = 'INTERACTIVE'
  UNION ALL SELECT cluster_id, 'R9.5', 'inefficient_range', 'medium', 25.0 FROM e WHERE auto AND ctype = 'JOB' AND lo > 0
  UNION ALL SELECT cluster_id, 'R9.6', 'no_autoscaling', 'high', 35.0 FROM e WHERE NOT auto AND w >= 4
  UNION ALL SELECT cluster_id, 'R9.7', 'inefficient_range', 'high', 40.0 FROM e WHERE NOT auto AND no_term AND w >= 2
  UNION ALL SELECT cluster_id, 'R9.8', 'inefficient_range', 'medium', 20.0 FROM e WHERE auto AND no_term
)
SELECT cluster_id, rule_id, issue_type, severity, CAST(savings_percent AS DOUBLE) AS savings_percent,
  CAST(printf('%.1f', least(80.0, SUM(savings_percent) OVER (PARTITION BY cluster_id))) AS DOUBLE) AS capped_savings
FROM f
