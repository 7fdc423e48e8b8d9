SELECT feed, account AS account_id, segment,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    cost / nullif(sum(clicks), 0) AS cost_per_click,
    1000 * cost / nullif(sum(impressions), 0) AS cpm,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM standing
WHERE source = 'insights_breakdown'
GROUP BY feed, account, segment
