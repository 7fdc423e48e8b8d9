WITH days AS (
    SELECT c.campaign_id, date, sum(spend) AS cost, sum(clicks) AS clicks,
        sum(impressions) AS impressions
    FROM standing JOIN chain c USING (ad_id)
    WHERE source = 'insights_ad'
    GROUP BY ALL
)
SELECT d.campaign_id, d.date, any_value(d.cost) AS cost,
    sum(e.cost) FILTER (e.date > d.date - 7) AS cost_7d,
    sum(e.clicks) FILTER (e.date > d.date - 7)::BIGINT AS clicks_7d,
    sum(e.impressions) FILTER (e.date > d.date - 7)::BIGINT AS impressions_7d,
    count(*) FILTER (e.date > d.date - 7) AS days_7d,
    100 * clicks_7d / nullif(impressions_7d, 0) AS ctr_7d, cost_7d / nullif(clicks_7d, 0) AS cpc_7d,
    sum(e.cost) FILTER (e.date >= date_trunc('month', d.date)) AS cost_month_to_date
FROM days d JOIN days e ON e.campaign_id = d.campaign_id AND e.date <= d.date
GROUP BY 1, 2
