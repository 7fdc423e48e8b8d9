SELECT date, ad_id, ad_name, ad_set_id, ad_set_name, c.campaign_id, c.campaign_name,
    campaign_pos[1] AS campaign_pos_1, ad_set_pos[1] AS ad_set_pos_1, c.account_id, c.account_name,
    creative_id, post_id, post_body, 'https://social.example/' || post_id AS post_url,
    image_permalink_url,
    sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS actions_purchase,
    sum(value) FILTER (measure = 'actions' AND action_type = 'lead') AS actions_lead,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase')
        AS action_values_purchase,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'lead') AS action_values_lead,
    true AS has_actions, true AS has_action_values,
    TIMESTAMP '2025-06-06 01:00:00' AS last_synced_at,
    (SELECT max(date) FROM standing WHERE source = 'insights_ad') AS last_data_date
FROM rows_and_elements
LEFT JOIN chain c USING (ad_id)
LEFT JOIN creative_details USING (creative_id)
WHERE source = 'insights_ad'
GROUP BY ALL
