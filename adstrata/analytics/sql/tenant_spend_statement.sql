WITH owners AS (
    SELECT DISTINCT ON (account_id, _time_extracted) *,
        make_timestamp(epoch_us(_time_extracted)) AS fetched
    FROM adaccounts
    ORDER BY COLUMNS(*) DESC
)
SELECT o.tenant, currency, date_trunc('month', date)::DATE AS month,
    count(DISTINCT account) AS accounts, sum(spend) AS cost,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS purchase_value,
    purchase_value / nullif(cost, 0) AS roas
FROM (SELECT * FROM rows_and_elements WHERE source = 'insights_ad') r
ASOF LEFT JOIN owners o ON r.account_key = o.account_id AND (r.date + 1)::TIMESTAMP > o.fetched
LEFT JOIN settings s ON r.account_key = s.account_id
GROUP BY 1, 2, 3
