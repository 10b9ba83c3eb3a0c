-- Seven-day moving mean of each cluster's daily efficiency score.
WITH d AS (
  SELECT cluster_id, metric_date, AVG(efficiency_score) AS daily_score
  FROM (SELECT DISTINCT * FROM cluster_utilization) u
  GROUP BY cluster_id, metric_date
)
SELECT a.cluster_id, a.metric_date, a.daily_score,
  (SELECT AVG(b.daily_score) FROM d b WHERE b.cluster_id = a.cluster_id
     AND b.metric_date BETWEEN a.metric_date - INTERVAL 6 DAY AND a.metric_date) AS score_7d,
  CAST((SELECT COUNT(b.daily_score) FROM d b WHERE b.cluster_id = a.cluster_id
     AND b.metric_date BETWEEN a.metric_date - INTERVAL 6 DAY AND a.metric_date) AS INTEGER) AS days_used
FROM d a
