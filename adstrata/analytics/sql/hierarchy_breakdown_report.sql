WITH segments AS (
    SELECT source, feed, level, entity_id, entity_name, segment, sum(spend) AS cost,
        sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
        sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS purchases,
        sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS purchase_value
    FROM levels
    WHERE source LIKE 'insights_breakdown%' AND level <> 'account'
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, 100 * clicks / nullif(impressions, 0) AS ctr,
    cost / nullif(purchases, 0) AS cost_per_purchase,
    cost / nullif(sum(cost) OVER (PARTITION BY source, feed, level, entity_id), 0) AS cost_share
FROM segments
