SELECT
    CASE grouping(c.account_id, c.campaign_id, ad_set_id, ad_id)
        WHEN 0 THEN 'ad' WHEN 1 THEN 'ad_set' WHEN 3 THEN 'campaign' WHEN 7 THEN 'account'
        ELSE 'total'
    END AS level,
    c.account_id, c.campaign_id, ad_set_id, ad_id,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    cost / nullif(sum(clicks), 0) AS cost_per_click,
    1000 * cost / nullif(sum(impressions), 0) AS cpm,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM standing LEFT JOIN chain c USING (ad_id)
WHERE source = 'insights_ad'
GROUP BY ROLLUP (c.account_id, c.campaign_id, ad_set_id, ad_id)
