WITH delivery AS (
    SELECT date, campaign_id, account_id, sum(spend) AS cost, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions, sum(reach)::BIGINT AS reach,
        sum(frequency) AS frequency
    FROM standing
    WHERE source = 'insights_campaign'
    GROUP BY ALL
), outcomes AS (
    SELECT date, campaign_id,
        sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS actions_purchase,
        sum(value) FILTER (measure = 'actions' AND action_type = 'lead') AS actions_lead,
        sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase')
            AS action_values_purchase,
        sum(value) FILTER (measure = 'action_values' AND action_type = 'lead') AS action_values_lead
    FROM elements
    WHERE source = 'insights_campaign'
    GROUP BY ALL
)
SELECT date, d.campaign_id, c.name AS campaign_name, d.account_id, a.name AS account_name,
    cost, clicks, impressions, reach, frequency, 0::BIGINT AS conversions,
    o.* EXCLUDE (date, campaign_id), true AS has_actions, true AS has_action_values,
    TIMESTAMP '2025-06-06 06:00:00' AS last_synced_at, max(date) OVER () AS last_data_date
FROM delivery d
LEFT JOIN outcomes o USING (date, campaign_id)
LEFT JOIN newest_snapshots c ON c.entity = 'campaigns' AND c.id = d.campaign_id
LEFT JOIN accounts a ON a.account_id = c.account_id
