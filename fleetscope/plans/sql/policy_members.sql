-- (policy, member cluster) rows with the member's summary fields.
SELECT p.policy_id, c.cluster_id,
  CASE WHEN c.cluster_name IS NULL OR c.cluster_name = '' THEN 'Unnamed Cluster' ELSE c.cluster_name END AS cluster_name,
  CASE WHEN c.state IN ('RUNNING','PENDING','RESTARTING','RESIZING','TERMINATING','TERMINATED','ERROR','UNKNOWN')
       THEN c.state ELSE 'UNKNOWN' END AS state,
  CASE WHEN c.state IN ('RUNNING','RESIZING','RESTARTING') AND c.start_time IS NOT NULL AND c.start_time <> 0
       THEN CAST(floor((1794096000000 - c.start_time) / 60000.0) AS BIGINT) ELSE 0 END AS uptime_minutes,
  CASE WHEN c.state IN ('RUNNING','RESIZING') THEN
       (CASE WHEN c.autoscale IS NOT NULL
             THEN (COALESCE(c.autoscale.min_workers, 0) + COALESCE(c.autoscale.max_workers, 0)) / 2.0
             ELSE COALESCE(c.num_workers, 0) END) + 1.0 ELSE 0.0 END AS estimated_dbu_per_hour
FROM policies p JOIN clusters c ON c.policy_id = p.policy_id
