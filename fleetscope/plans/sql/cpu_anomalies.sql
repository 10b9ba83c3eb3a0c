-- Cluster minutes whose mean CPU is more than three deviations from the prior hour.
WITH m AS (
  SELECT cluster_id, date_trunc('minute', ts) AS minute,
    AVG(COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0)) AS cpu
  FROM (SELECT DISTINCT * FROM node_metrics) d GROUP BY 1, 2
), b AS (
  SELECT cluster_id, minute, cpu,
    AVG(cpu) OVER w AS baseline_mean, STDDEV_POP(cpu) OVER w AS baseline_std, COUNT(cpu) OVER w AS n
  FROM m
  WINDOW w AS (PARTITION BY cluster_id ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING
               AND INTERVAL 1 SECOND PRECEDING)
)
SELECT cluster_id, minute, cpu, baseline_mean, baseline_std, (cpu - baseline_mean) / baseline_std AS z
FROM b WHERE n >= 10 AND baseline_std > 0 AND abs((cpu - baseline_mean) / baseline_std) > 3
