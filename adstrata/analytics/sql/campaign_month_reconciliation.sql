WITH daily AS (
    SELECT c.campaign_id, date_trunc('month', date)::DATE AS month,
        coalesce(sum(spend), 0) AS daily_spend, coalesce(sum(clicks), 0)::BIGINT AS daily_clicks
    FROM standing LEFT JOIN chain c USING (ad_id)
    WHERE source = 'insights_ad'
    GROUP BY ALL
), monthly AS (
    SELECT campaign_id, date_trunc('month', date)::DATE AS month,
        coalesce(sum(spend), 0) AS monthly_spend, coalesce(sum(clicks), 0)::BIGINT AS monthly_clicks
    FROM standing
    WHERE source = 'insights_campaign'
    GROUP BY ALL
)
SELECT campaign_id, month,
    CASE
        WHEN daily_spend IS NULL THEN 'monthly_only'
        WHEN monthly_spend IS NULL THEN 'daily_only'
        WHEN monthly_clicks = daily_clicks AND abs(monthly_spend - daily_spend) <= 0.015
            THEN 'match'
        ELSE 'differs'
    END AS status,
    monthly_spend, daily_spend, monthly_clicks, daily_clicks
FROM monthly FULL JOIN daily USING (campaign_id, month)
WHERE campaign_id IS NOT NULL AND month IN (SELECT month FROM daily)
