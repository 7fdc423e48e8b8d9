SELECT action_type, sum(value) AS total_value, sum(inline) AS inline_value,
    sum(_7_d_click) AS click_attributed_value, sum(_1_d_view) AS view_attributed_value,
    100 * inline_value / total_value AS inline_percentage,
    100 * click_attributed_value / total_value AS click_attribution_percentage,
    100 * view_attributed_value / total_value AS view_attribution_percentage
FROM elements
WHERE source = 'insights_campaign' AND measure = 'action_values' AND date >= '2024-06-06'
GROUP BY action_type
HAVING total_value > 0
ORDER BY total_value DESC
