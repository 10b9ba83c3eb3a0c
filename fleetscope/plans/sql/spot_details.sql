-- How each cluster buys its machines, beside its cost findings.
WITH c AS (
  SELECT *, CASE WHEN aws_attributes IS NOT NULL THEN 'aws' WHEN azure_attributes IS NOT NULL THEN 'azure'
    WHEN gcp_attributes IS NOT NULL THEN 'gcp' ELSE 'unknown' END AS cloud FROM clusters
), f AS (
  SELECT cluster_id, COUNT(*) AS findings, MAX(capped_savings) AS capped FROM ({{cost_report}}) GROUP BY 1
)
SELECT c.cluster_id, cloud,
  COALESCE(CASE cloud WHEN 'aws' THEN aws_attributes.availability IN ('SPOT', 'SPOT_WITH_FALLBACK')
    WHEN 'azure' THEN azure_attributes.availability IN ('SPOT_AZURE', 'SPOT_WITH_FALLBACK_AZURE')
    WHEN 'gcp' THEN gcp_attributes.use_preemptible_executors END, false) AS uses_spot,
  CASE WHEN cloud = 'aws' THEN aws_attributes.spot_bid_price_percent END AS spot_bid_price,
  CASE cloud WHEN 'aws' THEN aws_attributes.first_on_demand WHEN 'azure' THEN azure_attributes.first_on_demand END AS first_on_demand,
  CASE WHEN cloud = 'aws' THEN aws_attributes.zone_id END AS availability_zone,
  CASE WHEN cloud = 'aws' THEN aws_attributes.ebs_volume_type END AS ebs_volume_type,
  COALESCE(findings, 0) AS findings, CAST(COALESCE(capped, 0) AS INTEGER) AS capped_savings
FROM c LEFT JOIN f USING (cluster_id)
