-- Every cluster with its policy's name.
SELECT c.cluster_id, c.policy_id,
  CASE WHEN p.policy_id IS NULL THEN NULL WHEN p.name IS NULL OR p.name = '' THEN 'Unnamed Policy' ELSE p.name END
    AS policy_name
FROM clusters c LEFT JOIN policies p ON c.policy_id = p.policy_id
