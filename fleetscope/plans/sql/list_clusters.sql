-- First 100 clusters by state rank, then name (code points), then listing position.
WITH s AS (
  SELECT cluster_id, list_pos,
    CASE WHEN cluster_name IS NULL OR cluster_name = '' THEN 'Unnamed Cluster' ELSE cluster_name END AS cluster_name,
    CASE WHEN state IN ('RUNNING','PENDING','RESTARTING','RESIZING','TERMINATING','TERMINATED','ERROR','UNKNOWN')
         THEN state ELSE 'UNKNOWN' END AS state,
    CASE WHEN state IN ('RUNNING','RESIZING') THEN
         (CASE WHEN autoscale IS NOT NULL
               THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0
               ELSE COALESCE(num_workers, 0) END) + 1.0 ELSE 0.0 END AS estimated_dbu_per_hour,
    CASE WHEN state IN ('RUNNING','RESIZING','RESTARTING') AND start_time IS NOT NULL AND start_time <> 0
         THEN CAST(floor((1794096000000 - start_time) / 60000.0) AS BIGINT) ELSE 0 END AS uptime_minutes
  FROM clusters
), r AS (
  SELECT *, list_position(['RUNNING','PENDING','RESTARTING','RESIZING','TERMINATING','TERMINATED','ERROR','UNKNOWN'], state) AS sr
  FROM s
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sr, cluster_name COLLATE "C", list_pos) AS INTEGER) AS rank,
       cluster_id, cluster_name, state, estimated_dbu_per_hour, uptime_minutes
FROM r
ORDER BY rank
LIMIT 100
