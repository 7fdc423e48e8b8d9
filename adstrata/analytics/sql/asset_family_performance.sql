SELECT family_id, family_size, count(DISTINCT ad_id) AS ad_count,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS purchases,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS purchase_value,
    cost / nullif(sum(clicks), 0) AS cost_per_click,
    1000 * cost / nullif(sum(impressions), 0) AS cpm,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr, purchase_value / nullif(cost, 0) AS roas
FROM rows_and_elements
LEFT JOIN chain USING (ad_id)
LEFT JOIN creative_asset_families USING (creative_id)
WHERE source = 'insights_ad'
GROUP BY 1, 2
