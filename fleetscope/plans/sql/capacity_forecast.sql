-- Least-squares trend of daily peak memory over the last seven days and days until full.
WITH p AS (
  SELECT cluster_id, CAST(ts AS DATE) AS d, MAX(mem_used_percent) AS peak
  FROM node_metrics WHERE ts >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1, 2
), x AS (
  SELECT cluster_id, peak, CAST(d - DATE '2026-11-08' AS DOUBLE) AS dx FROM p WHERE peak IS NOT NULL
), f AS (
  SELECT cluster_id, CAST(COUNT(*) AS INTEGER) AS days, regr_slope(peak, dx) AS slope_per_day,
    regr_intercept(peak, dx) AS intercept, MAX(dx) AS last_x
  FROM x GROUP BY 1 HAVING COUNT(*) >= 3
)
SELECT cluster_id, days, slope_per_day, intercept + slope_per_day * last_x AS fitted_last,
  CASE WHEN slope_per_day > 0 THEN (100.0 - (intercept + slope_per_day * last_x)) / slope_per_day END AS days_to_full
FROM f
