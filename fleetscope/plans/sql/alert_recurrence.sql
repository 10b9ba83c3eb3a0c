-- Threshold breaches recurring on the same ISO weekday on two or more dates.
WITH b AS (
  SELECT cluster_id, 'high_cpu' AS alert_type, CAST(ts AS DATE) AS d FROM node_metrics
    WHERE COALESCE(cpu_user_percent, 0) + COALESCE(cpu_system_percent, 0) > 80
  UNION SELECT cluster_id, 'high_memory', CAST(ts AS DATE) FROM node_metrics WHERE mem_used_percent > 90
  UNION SELECT cluster_id, 'high_disk', CAST(ts AS DATE) FROM node_metrics WHERE disk_used_percent > 90
)
SELECT cluster_id, alert_type, CAST(isodow(d) AS INTEGER) AS weekday, CAST(COUNT(*) AS INTEGER) AS days,
  MIN(d) AS first_date, MAX(d) AS last_date
FROM b GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
