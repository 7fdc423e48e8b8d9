SELECT campaign_name, sum(spend) AS total_cost, sum(clicks)::BIGINT AS total_clicks,
    sum(impressions)::BIGINT AS total_impressions,
    total_cost / nullif(total_clicks, 0) AS cost_per_click,
    1000 * total_cost / nullif(total_impressions, 0) AS cpm,
    100 * total_clicks / nullif(total_impressions, 0) AS ctr
FROM standing
WHERE source = 'insights_campaign' AND date >= '2025-03-06'
GROUP BY campaign_name
HAVING total_cost > 0
ORDER BY total_cost DESC
