WITH ranges AS (
    SELECT DISTINCT account, min(date) OVER run AS min_date, max(date) OVER run AS max_date
    FROM insight_rows
    WHERE source = 'insights_ad' AND is_valid
    WINDOW run AS (PARTITION BY run_id)
), gap_starts AS (
    SELECT DISTINCT r.account, r.max_date + 1 AS first_date
    FROM ranges r
    ANTI JOIN ranges o ON o.account = r.account AND r.max_date + 1 BETWEEN o.min_date AND o.max_date
)
SELECT account AS account_id, first_date, min(min_date) - 1 AS last_date,
    (min(min_date) - first_date)::INTEGER AS days
FROM gap_starts JOIN ranges USING (account)
WHERE min_date > first_date
GROUP BY 1, 2
