SELECT campaign_id, action_type, sum(value) AS total_actions, sum(inline) AS inline_actions,
    sum(_7_d_click) AS click_attributed, sum(_1_d_view) AS view_attributed
FROM elements
WHERE source = 'insights_campaign' AND measure = 'actions' AND date >= '2024-12-06'
GROUP BY ALL
ORDER BY total_actions DESC
