SELECT campaign_id, sum(if(action_type = 'purchase', value, 0)) AS purchase_value,
    sum(if(action_type = 'add_to_cart', value, 0)) AS cart_value,
    sum(if(action_type = 'lead', value, 0)) AS lead_value, sum(value) AS total_value
FROM elements
WHERE source = 'insights_campaign' AND measure = 'action_values' AND date >= '2025-03-06'
GROUP BY ALL
ORDER BY total_value DESC
