SELECT c.campaign_id, c.campaign_name,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    cost / nullif(sum(clicks), 0) AS cost_per_click,
    1000 * cost / nullif(sum(impressions), 0) AS cpm,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM insight_rows JOIN newest_runs USING (source, feed, run_id) LEFT JOIN chain c USING (ad_id)
WHERE source = 'insights_ad' AND is_valid
GROUP BY 1, 2
