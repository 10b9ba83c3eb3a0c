-- Daily nodes, samples, node hours, CPU and memory per cluster; identical rows once.
SELECT cluster_id, CAST(ts AS DATE) AS metric_date, COUNT(DISTINCT instance_id) AS nodes, COUNT(*) AS samples,
  COUNT(*) * 15 / 3600.0 AS node_hours,
  AVG(COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0)) AS avg_cpu,
  MAX(COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0)) AS max_cpu,
  AVG(mem_used_percent) AS avg_mem, MAX(mem_used_percent) AS max_mem
FROM (SELECT DISTINCT * FROM node_metrics) d
GROUP BY 1, 2
