-- Fleet inventory tagged with workspace name and URL without trailing slashes.
SELECT cluster_id, workspace_name,
  CASE WHEN workspace_name IS NULL THEN NULL ELSE regexp_replace(workspace_url, '/+$', '') END AS workspace_url
FROM clusters
