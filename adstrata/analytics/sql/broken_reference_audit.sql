WITH referrers AS (
    SELECT 'insight_ad' AS link, ad_id AS missing_key FROM standing WHERE source = 'insights_ad'
    UNION ALL SELECT 'ad_adset', adset_id FROM newest_snapshots WHERE entity = 'ads'
    UNION ALL SELECT 'ad_creative', creative_id FROM newest_snapshots WHERE entity = 'ads'
    UNION ALL SELECT 'adset_campaign', campaign_id FROM newest_snapshots WHERE entity = 'adsets'
    UNION ALL SELECT 'campaign_account', account_id FROM newest_snapshots WHERE entity = 'campaigns'
), targets AS (
    SELECT 'insight_ad' AS link, id AS missing_key FROM ads
    UNION ALL SELECT 'ad_adset', id FROM adsets
    UNION ALL SELECT 'ad_creative', id FROM creatives
    UNION ALL SELECT 'adset_campaign', id FROM campaigns
    UNION ALL SELECT 'campaign_account', account_id FROM adaccounts
)
SELECT link, missing_key, count(*) AS referrers
FROM referrers ANTI JOIN targets USING (link, missing_key)
GROUP BY ALL
