WITH totals AS (
    SELECT source, feed, ad_id, date, coalesce(sum(spend), 0) AS spend,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM standing
    GROUP BY ALL
)
SELECT b.feed, b.ad_id, b.date, if(a.ad_id IS NULL, 'no_ad_row', 'differs') AS problem,
    b.spend AS breakdown_spend, a.spend AS ad_spend,
    b.clicks AS breakdown_clicks, a.clicks AS ad_clicks,
    b.impressions AS breakdown_impressions, a.impressions AS ad_impressions
FROM totals b
LEFT JOIN totals a ON a.source = 'insights_ad' AND a.ad_id = b.ad_id AND a.date = b.date
WHERE b.source = 'insights_breakdown' AND (
    a.ad_id IS NULL OR a.clicks <> b.clicks OR a.impressions <> b.impressions
    OR abs(a.spend - b.spend) > 0.015
)
