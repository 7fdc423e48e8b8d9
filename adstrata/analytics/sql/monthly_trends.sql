SELECT strftime(date, '%Y-%m') AS month, sum(spend) AS total_cost,
    sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
    sum(reach)::BIGINT AS total_reach, avg(frequency) AS avg_frequency
FROM standing
WHERE source = 'insights_campaign' AND date >= '2023-06-06'
GROUP BY ALL
ORDER BY month
