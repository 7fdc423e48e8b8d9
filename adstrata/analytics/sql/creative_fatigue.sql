WITH shown AS (
    SELECT *, (date - min(date) OVER (PARTITION BY creative_id)) // 7 + 1 AS week_live
    FROM standing JOIN chain USING (ad_id)
    WHERE source = 'insights_ad' AND impressions > 0 AND creative_id IS NOT NULL
), weeks AS (
    SELECT creative_id, week_live, sum(spend) AS cost, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions, 100 * sum(clicks) / sum(impressions) AS ctr
    FROM shown
    GROUP BY 1, 2
)
SELECT w.*, 100 * w.ctr / nullif(launch.ctr, 0) AS ctr_retained
FROM weeks w JOIN weeks launch ON launch.creative_id = w.creative_id AND launch.week_live = 1
