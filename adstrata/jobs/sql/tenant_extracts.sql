SELECT tenant, feed, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    sum(spend) AS spend, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM standing
WHERE source = 'insights_breakdown' AND tenant IN ('alder', 'birch', 'cedar')
GROUP BY ALL
