SELECT campaign_id, action_type, sum(value) AS total_actions
FROM elements
WHERE source = 'insights_campaign' AND measure = 'actions' AND date >= '2025-03-06'
GROUP BY campaign_id, action_type
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY total_actions DESC, action_type) = 1
ORDER BY total_actions DESC
