-- Each ad with its ad set, campaign and account, and the pieces of their names.
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(try_cast(regexp_extract(COLUMNS('^(start|stop)_time$'),
        '^ *\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d) *$'
    ) AS TIMESTAMPTZ)))::DATE AS '\1_date'
    FROM newest_snapshots
    WHERE entity = 'campaigns'
)
SELECT ad.id AS ad_id, ad.name AS ad_name, ad.creative_id,
    ad_set.id AS ad_set_id, ad_set.name AS ad_set_name,
    campaign.id AS campaign_id, campaign.name AS campaign_name,
    account.account_id, account.name AS account_name,
    campaign.start_date AS campaign_start_date, campaign.stop_date AS campaign_end_date,
    [regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR piece IN string_split(campaign.name, '|')] AS campaign_pos,
    [regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR piece IN string_split(ad_set.name, '_')] AS ad_set_pos
FROM (SELECT * FROM newest_snapshots WHERE entity = 'ads') ad
LEFT JOIN newest_snapshots ad_set ON ad_set.entity = 'adsets' AND ad_set.id = ad.adset_id
LEFT JOIN dated campaign ON campaign.id = ad_set.campaign_id
LEFT JOIN accounts account ON account.account_id = campaign.account_id
