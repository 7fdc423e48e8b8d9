SELECT account AS account_id, ad.id IS NOT NULL AS known, effective_status, count(*) AS row_count,
    count(DISTINCT ad_id) AS ad_count, sum(spend) AS cost, sum(clicks)::BIGINT AS clicks
FROM (SELECT * FROM standing WHERE source = 'insights_ad') r
ASOF LEFT JOIN (SELECT * FROM snapshots WHERE entity = 'ads') ad
    ON r.ad_id = ad.id AND (r.date + 1)::TIMESTAMP > ad.fetched
GROUP BY 1, 2, 3
