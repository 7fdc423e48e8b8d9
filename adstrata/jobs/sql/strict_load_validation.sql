WITH checked AS (
    SELECT *, bool_and(is_valid) OVER run AS loaded,
        min(date) OVER run AS min_date, max(date) OVER run AS max_date
    FROM insight_rows
    WHERE source = 'insights_ad'
    WINDOW run AS (PARTITION BY run_id)
), scopes AS (
    SELECT DISTINCT run_id, account, min_date, max_date FROM checked WHERE loaded
)
SELECT run_id, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS bad_dates,
    count(*) FILTER (
        (account_id IS NOT NULL AND account IS NULL) OR (raw_clicks IS NOT NULL AND clicks IS NULL)
        OR (raw_impressions IS NOT NULL AND impressions IS NULL)
        OR (raw_spend IS NOT NULL AND spend IS NULL)
    ) AS bad_figures,
    loaded,
    count(*) FILTER (loaded AND NOT EXISTS (
        SELECT 1 FROM scopes s
        WHERE s.account = r.account AND s.run_id > r.run_id
            AND r.date BETWEEN s.min_date AND s.max_date
    )) AS rows_remaining
FROM checked r
GROUP BY run_id, loaded
