SELECT campaign_id, action_type, sum(value) AS total_value, sum(inline) AS inline_value,
    sum(_7_d_click) AS click_attributed_value, sum(_1_d_view) AS view_attributed_value
FROM elements
WHERE source = 'insights_campaign' AND measure = 'action_values' AND date >= '2024-12-06'
GROUP BY ALL
ORDER BY total_value DESC
