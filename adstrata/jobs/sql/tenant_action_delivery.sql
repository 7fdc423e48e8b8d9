SELECT tenant, source, feed, model, action_type, count(*) AS row_count, min(date) AS first_date,
    max(date) AS last_date, sum(amount) AS amount
FROM model_rows
WHERE model <> 'base' AND tenant IN ('alder', 'birch', 'cedar')
GROUP BY ALL
