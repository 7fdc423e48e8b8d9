-- The standing rows of the account tables, where the daily feed takes any account id as text.
WITH daily AS (
    SELECT * REPLACE (account_id AS account_key),
        min(date) OVER run AS min_date, max(date) OVER run AS max_date
    FROM insight_rows
    WHERE source = 'insights_account' AND feed = 'daily' AND year(date) > 0
        AND account_id IS NOT NULL AND publisher_platform IS NOT NULL
    WINDOW run AS (PARTITION BY run_id)
)
SELECT * FROM daily r
ANTI JOIN (SELECT DISTINCT account_key, run_id, min_date, max_date FROM daily) s
    ON s.account_key = r.account_key AND s.run_id > r.run_id
        AND r.date BETWEEN s.min_date AND s.max_date
UNION ALL BY NAME SELECT * FROM standing WHERE source = 'insights_account' AND feed <> 'daily'
