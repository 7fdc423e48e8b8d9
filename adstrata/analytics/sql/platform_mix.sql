WITH platforms AS (
    SELECT feed, account_key AS account_id, date, publisher_platform, sum(spend) AS cost,
        sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
        sum(reach)::BIGINT AS reach
    FROM account_delivery
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    100 * cost / nullif(sum(cost) OVER (PARTITION BY feed, account_id, date), 0) AS cost_share,
    cost / nullif(clicks, 0) AS cost_per_click, 1000 * cost / nullif(impressions, 0) AS cpm,
    100 * clicks / nullif(impressions, 0) AS ctr,
    1000 * cost / nullif(reach, 0) AS cost_per_mille_reached
FROM platforms
