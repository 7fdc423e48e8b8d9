SELECT action_type, sum(value) AS total_actions, sum(inline) AS inline_actions,
    sum(_7_d_click) AS click_attributed, sum(_1_d_view) AS view_attributed,
    100 * inline_actions / total_actions AS inline_percentage,
    100 * click_attributed / total_actions AS click_attribution_percentage,
    100 * view_attributed / total_actions AS view_attribution_percentage
FROM elements
WHERE source = 'insights_campaign' AND measure = 'actions' AND date >= '2024-06-06'
GROUP BY action_type
HAVING total_actions > 0
ORDER BY total_actions DESC
