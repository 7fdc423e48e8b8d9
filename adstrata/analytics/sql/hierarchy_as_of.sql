WITH states AS (
    SELECT * FROM snapshots
    WHERE fetched <= TIMESTAMP '2025-04-30 12:00:00'
    QUALIFY fetched = max(fetched) OVER (PARTITION BY entity, id)
), account_states AS (
    SELECT DISTINCT ON (account_id) * FROM adaccounts
    WHERE _time_extracted <= TIMESTAMPTZ '2025-04-30 12:00:00+00'
    ORDER BY _time_extracted DESC, COLUMNS(*) DESC
)
SELECT ad.id AS ad_id, ad.name AS ad_name, ad.effective_status, ad.fetched AS seen_at,
    ad_set.id AS ad_set_id, ad_set.name AS ad_set_name,
    campaign.id AS campaign_id, campaign.name AS campaign_name,
    account.account_id, account.name AS account_name
FROM states ad
LEFT JOIN states ad_set ON ad_set.entity = 'adsets' AND ad_set.id = ad.adset_id
LEFT JOIN states campaign ON campaign.entity = 'campaigns' AND campaign.id = ad_set.campaign_id
LEFT JOIN account_states account ON account.account_id = campaign.account_id
WHERE ad.entity = 'ads'
