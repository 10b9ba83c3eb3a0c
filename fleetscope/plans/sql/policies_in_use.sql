-- Policies used by at least one cluster.
SELECT policy_id, CASE WHEN name IS NULL OR name = '' THEN 'Unnamed Policy' ELSE name END AS name
FROM policies p
WHERE EXISTS (SELECT 1 FROM clusters c WHERE c.policy_id = p.policy_id)
