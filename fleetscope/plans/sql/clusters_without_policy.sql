-- Clusters with no policy or an unknown policy id.
SELECT c.cluster_id, c.policy_id, c.state,
  CASE WHEN c.policy_id IS NULL OR c.policy_id = '' THEN 'none' ELSE 'unknown_policy' END AS reason
FROM clusters c
WHERE c.policy_id IS NULL OR c.policy_id = ''
   OR NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
