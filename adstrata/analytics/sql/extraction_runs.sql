SELECT source, feed, run_id, min(fetched) AS started_at, max(fetched) AS ended_at,
    count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
    min(date) FILTER (is_valid) AS min_date, max(date) FILTER (is_valid) AS max_date,
    count(DISTINCT account_key) FILTER (is_valid) AS accounts
FROM insight_rows
GROUP BY ALL
