-- The five insight tables as one.
SELECT 'insights_ad' AS source, '' AS feed, * FROM insights_ad
UNION ALL BY NAME SELECT 'insights_campaign' AS source, '' AS feed, * FROM insights_campaign
UNION ALL BY NAME SELECT 'insights_account' AS source, * FROM insights_account
UNION ALL BY NAME SELECT 'insights_breakdown' AS source, * FROM insights_breakdown
UNION ALL BY NAME
SELECT 'insights_breakdown_monthly' AS source, * FROM insights_breakdown_monthly
