SELECT strftime(date, '%Y-%m') AS month, action_type, sum(value) AS total_actions
FROM elements
WHERE source = 'insights_campaign' AND measure = 'actions' AND date >= '2023-06-06'
GROUP BY ALL
ORDER BY month, total_actions DESC
