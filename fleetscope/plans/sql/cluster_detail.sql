-- Full detail per cluster: summary, configuration maps, termination text, cloud, workspace.
SELECT cluster_id,
  CASE WHEN cluster_name IS NULL OR cluster_name = '' THEN 'Unnamed Cluster' ELSE cluster_name END AS cluster_name,
  CASE WHEN state IN ('RUNNING','PENDING','RESTARTING','RESIZING','TERMINATING','TERMINATED','ERROR','UNKNOWN')
       THEN state ELSE 'UNKNOWN' END AS state,
  CASE WHEN cluster_source IN ('UI','API','JOB','MODELS','PIPELINE','PIPELINE_MAINTENANCE','SQL')
       THEN cluster_source END AS cluster_source,
  creator_user_name, policy_id, spark_version, node_type_id, driver_node_type_id, num_workers,
  autoscale.min_workers AS min_workers, autoscale.max_workers AS max_workers, autotermination_minutes,
  CASE WHEN start_time IS NULL OR start_time = 0 THEN NULL ELSE epoch_ms(start_time) END AS start_time,
  CASE WHEN state IN ('RUNNING','RESIZING','RESTARTING') AND start_time IS NOT NULL AND start_time <> 0
       THEN CAST(floor((1794096000000 - start_time) / 60000.0) AS BIGINT) ELSE 0 END AS uptime_minutes,
  CASE WHEN state IN ('RUNNING','RESIZING') THEN
       (CASE WHEN autoscale IS NOT NULL
             THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) / 2.0
             ELSE COALESCE(num_workers, 0) END) + 1.0 ELSE 0.0 END AS estimated_dbu_per_hour,
  CASE WHEN termination_reason IS NULL THEN NULL
       ELSE NULLIF(array_to_string(list_concat(
              list_filter([NULLIF(termination_reason.code, ''), NULLIF(termination_reason.type, '')],
                          lambda x: x IS NOT NULL),
              list_transform(list_sort(COALESCE(map_entries(termination_reason.parameters), [])),
                             lambda e: e.key || '=' || COALESCE(e.value, ''))), ' - '), '') END AS termination_reason,
  COALESCE(spark_conf, MAP {}) AS spark_conf,
  COALESCE(custom_tags, MAP {}) AS custom_tags,
  COALESCE(spark_env_vars, MAP {}) AS spark_env_vars,
  COALESCE(init_scripts, []) AS init_scripts,
  CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure'
       WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'unknown' END AS cloud,
  workspace_name
FROM clusters
