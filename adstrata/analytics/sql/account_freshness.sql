WITH feeds AS (
    SELECT source, feed, max(run_id) AS last_run, max(date) FILTER (is_valid) AS last_day
    FROM insight_rows
    GROUP BY ALL
)
SELECT source, feed, account_key AS account_id, max(run_id) AS last_run_id,
    max(fetched) AS last_fetched_at, max(date) AS last_date,
    min(last_run - run_id) AS runs_missed, min(last_day - date)::INTEGER AS days_behind
FROM insight_rows JOIN feeds USING (source, feed)
WHERE is_valid AND account_key IS NOT NULL
GROUP BY 1, 2, 3
