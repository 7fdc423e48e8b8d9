SELECT action_type, sum(value) AS total_value, count(DISTINCT campaign_id) AS campaign_count
FROM elements
WHERE source = 'insights_campaign' AND measure = 'action_values' AND date >= '2025-03-06'
GROUP BY ALL
ORDER BY total_value DESC
