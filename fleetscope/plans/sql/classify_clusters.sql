-- Workload type, cloud, Photon use and nominal workers per cluster.
SELECT cluster_id,
  CASE WHEN cluster_source IN ('JOB','SQL','MODELS') THEN cluster_source
       WHEN cluster_source IN ('PIPELINE','PIPELINE_MAINTENANCE') THEN 'PIPELINE'
       ELSE 'INTERACTIVE' END AS cluster_type,
  CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure'
       WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'unknown' END AS cloud,
  COALESCE(contains(lower(spark_version), 'photon'), false) AS is_photon,
  CAST(CASE WHEN autoscale IS NOT NULL
            THEN (COALESCE(autoscale.min_workers, 0) + COALESCE(autoscale.max_workers, 0)) // 2
            ELSE COALESCE(num_workers, 0) END AS INTEGER) AS workers
FROM clusters
