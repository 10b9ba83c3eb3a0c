-- Policies with defaulted name and flag and creation time.
SELECT policy_id,
  CASE WHEN name IS NULL OR name = '' THEN 'Unnamed Policy' ELSE name END AS name,
  COALESCE(is_default, false) AS is_default,
  epoch_ms(created_at_timestamp) AS created_at,
  creator_user_name, description
FROM policies
