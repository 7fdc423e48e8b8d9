SELECT date, c.campaign_id, c.campaign_name, c.account_id, c.account_name,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    (SELECT max(date) FROM standing WHERE source = 'insights_ad') AS last_data_date
FROM standing JOIN chain c USING (ad_id)
WHERE source = 'insights_ad'
    AND c.account_id IN ('100200300400500', '310000000001009', '310000000002018', '310000000003027')
    AND regexp_matches(c.campaign_name, 'Sales|Leads') AND NOT regexp_matches(ad_name, '[Tt]est')
GROUP BY ALL
