WITH ad_rows AS (
    SELECT *, list_contains(list(run_id) OVER (PARTITION BY account, ad_id, date), restated_by)
        AS replaced
    FROM valid_rows
    WHERE source = 'insights_ad'
), moves AS (
    SELECT run_id, account, spend, true AS added, false AS vanished FROM ad_rows
    UNION ALL
    SELECT restated_by, account, spend, false, NOT replaced FROM ad_rows WHERE restated_by NOTNULL
)
SELECT run_id, account AS account_id, count(*) FILTER (added) AS rows_added,
    count(*) FILTER (NOT added) AS rows_deleted, count(*) FILTER (vanished) AS rows_vanished,
    sum(spend) FILTER (added) AS spend_added, sum(spend) FILTER (NOT added) AS spend_deleted
FROM moves
GROUP BY ALL
