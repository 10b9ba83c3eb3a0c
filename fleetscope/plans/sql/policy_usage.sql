-- Member and running-member counts per policy.
SELECT p.policy_id, CASE WHEN p.name IS NULL OR p.name = '' THEN 'Unnamed Policy' ELSE p.name END AS name,
  (SELECT COUNT(*) FROM clusters c WHERE c.policy_id = p.policy_id) AS cluster_count,
  (SELECT COUNT(*) FROM clusters c WHERE c.policy_id = p.policy_id AND c.state = 'RUNNING') AS running_count
FROM policies p
