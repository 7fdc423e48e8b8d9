WITH segments AS (
    SELECT feed, date_trunc('month', date)::DATE AS month, segment,
        sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
        sum(value) FILTER (action_type = 'purchase') AS purchases
    FROM rows_and_elements
    WHERE source = 'insights_breakdown_monthly'
    GROUP BY 1, 2, 3
)
SELECT *, 100 * cost / nullif(sum(cost) OVER (PARTITION BY feed, month), 0) AS cost_share,
    cost / nullif(clicks, 0) AS cost_per_click, 1000 * cost / nullif(impressions, 0) AS cpm,
    100 * clicks / nullif(impressions, 0) AS ctr, cost / nullif(purchases, 0) AS cost_per_purchase
FROM segments
