-- Running clusters whose id contains 'a' in any case.
SELECT cluster_id, state, policy_id FROM clusters
WHERE state = 'RUNNING' AND contains(lower(cluster_id), 'a')
