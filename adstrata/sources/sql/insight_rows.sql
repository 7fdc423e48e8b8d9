-- Every row of the five insight tables, with its run and with its text read.
WITH typed AS (
    SELECT * EXCLUDE (clicks, impressions, reach, spend, frequency),
        clicks AS raw_clicks, impressions AS raw_impressions, spend AS raw_spend,
        try_cast(regexp_extract(COLUMNS('^(clicks|impressions|reach)$'), '^ *[+-]?\d+ *$')
            AS BIGINT) AS '\1',
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('^(spend|frequency)$'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
        ) AS DOUBLE), 'inf'), '-inf') AS '\1',
        try_cast(regexp_extract(account_id, '^ *[+-]?\d+ *$') AS BIGINT) AS account,
        try_cast(regexp_extract(date_start, '^ *\d{4}-\d\d?-\d\d? *$') AS DATE) AS date,
        make_timestamp(epoch_us(_time_extracted)) AS fetched,
        epoch_us(_time_extracted) - lag(epoch_us(_time_extracted))
            OVER (PARTITION BY source, feed ORDER BY _time_extracted) AS pause
    FROM landed_rows
)
SELECT *,
    1 + count(*) FILTER (pause >= 121000000)
        OVER (PARTITION BY source, feed ORDER BY fetched) AS run_id,
    coalesce(year(date) > 0, false) AND (
        source <> 'insights_account' OR (account IS NOT NULL AND publisher_platform IS NOT NULL)
    ) AS is_valid,
    source = 'insights_breakdown' AND feed = 'region' AS has_pairs,
    if(source = 'insights_campaign'
        OR (source = 'insights_breakdown' AND feed IN ('platform', 'region')),
        account_id, account::VARCHAR) AS account_key
FROM typed
