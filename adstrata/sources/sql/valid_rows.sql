-- The valid insight rows, each with the first later run that restates it, if any.
WITH scopes AS (
    SELECT DISTINCT source, feed, run_id, account_key,
        min(date) OVER run AS min_date, max(date) OVER run AS max_date
    FROM insight_rows
    WHERE is_valid
    WINDOW run AS (PARTITION BY source, feed, run_id)
)
SELECT *, (
    SELECT min(s.run_id) FROM scopes s
    WHERE s.source = r.source AND s.feed = r.feed AND s.account_key = r.account_key
        AND s.run_id > r.run_id AND r.date BETWEEN s.min_date AND s.max_date
) AS restated_by
FROM insight_rows r
WHERE is_valid
