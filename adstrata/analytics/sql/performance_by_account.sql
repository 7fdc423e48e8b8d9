SELECT account_name, campaign_name, sum(spend) AS total_cost, sum(clicks)::BIGINT AS total_clicks,
    sum(impressions)::BIGINT AS total_impressions, avg(frequency) AS avg_frequency
FROM standing
WHERE source = 'insights_campaign' AND date >= '2024-12-06'
GROUP BY ALL
ORDER BY total_cost DESC
