WITH opened AS (
    SELECT *, to_json([account_id, campaign_id, adset_id, name, effective_status, updated_time,
        created_time, tenant]) AS state
    FROM offers
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity, id ORDER BY fetched)
), days AS (
    SELECT date, ad_id, sum(spend) AS cost, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions
    FROM standing
    WHERE source = 'insights_ad'
    GROUP BY 1, 2
), held AS (
    SELECT * FROM opened JOIN (SELECT DISTINCT date FROM days) ON fetched::DATE <= date
    QUALIFY fetched = max(fetched) OVER (PARTITION BY entity, id, date)
), owners AS (
    SELECT DISTINCT ON (date, account_id) * FROM held WHERE entity = 'adaccounts' ORDER BY id DESC
)
SELECT d.date, ad_id, ad.name AS ad_name, ad.effective_status, ad.fetched AS ad_effective_from,
    s.id AS ad_set_id, s.name AS ad_set_name, c.id AS campaign_id, c.name AS campaign_name,
    o.account_id, o.name AS account_name, o.tenant, cost, clicks, impressions
FROM days d
LEFT JOIN held ad ON ad.entity = 'ads' AND ad.date = d.date AND ad.id = d.ad_id
LEFT JOIN held s ON s.entity = 'adsets' AND s.date = d.date AND s.id = ad.adset_id
LEFT JOIN held c ON c.entity = 'campaigns' AND c.date = d.date AND c.id = s.campaign_id
LEFT JOIN owners o ON o.date = d.date AND o.account_id = c.account_id
