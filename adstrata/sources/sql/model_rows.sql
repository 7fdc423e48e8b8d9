-- The rows of every fact table, each with its amount.
SELECT *, 'base' AS model, spend AS amount FROM standing WHERE source <> 'insights_account'
UNION ALL BY NAME SELECT *, 'base' AS model, spend AS amount FROM account_delivery
UNION ALL BY NAME SELECT *, measure AS model, value AS amount FROM elements
UNION ALL BY NAME SELECT * EXCLUDE (clicks, impressions), measure AS model,
    conversion_type AS action_type, coalesce(conversion_value, conversion_count) AS amount
FROM pairs
