SELECT date_trunc('month', date)::DATE AS month, campaign_pos[1] AS market,
    campaign_pos[2] AS objective, ad_set_pos[1] AS audience, count(DISTINCT ad_id) AS ad_count,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS purchases,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS purchase_value,
    purchase_value / nullif(cost, 0) AS roas
FROM rows_and_elements LEFT JOIN chain USING (ad_id)
WHERE source = 'insights_ad'
GROUP BY 1, 2, 3, 4
