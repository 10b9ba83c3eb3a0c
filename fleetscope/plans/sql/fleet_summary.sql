-- Fleet counts by state, running workers and running hourly DBU.
SELECT COUNT(*) AS total_clusters,
  COUNT(*) FILTER (WHERE state = 'RUNNING') AS running_clusters,
  COUNT(*) FILTER (WHERE state = 'PENDING') AS pending_clusters,
  COUNT(*) FILTER (WHERE state = 'TERMINATED') AS terminated_clusters,
  COALESCE(SUM(CASE WHEN num_workers IS NOT NULL AND num_workers <> 0 THEN num_workers
                    WHEN autoscale IS NOT NULL
                    THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2
                    ELSE 0 END) FILTER (WHERE state = 'RUNNING'), 0)::BIGINT AS total_workers,
  COALESCE(SUM((CASE WHEN autoscale IS NOT NULL
                     THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0
                     ELSE COALESCE(num_workers, 0) END) + 1.0) FILTER (WHERE state = 'RUNNING'), 0.0)
    AS total_dbu_per_hour
FROM clusters
