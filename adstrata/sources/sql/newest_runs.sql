-- The last run of each insight table and feed.
SELECT source, feed, max(run_id) AS run_id FROM insight_rows GROUP BY ALL
