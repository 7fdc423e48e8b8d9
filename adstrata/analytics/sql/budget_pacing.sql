WITH plans AS (
    SELECT campaign_id, account_id, currency, coalesce(zones.name, 'UTC') AS zone_name,
        try_cast(regexp_extract(COLUMNS('^(start|stop)_time$'),
            '^ *\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d) *$') AS TIMESTAMPTZ) AS '\1s_at',
        nullif(try_cast(regexp_extract(COLUMNS('^(.*)_budget$'),
            '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 'inf') AS '\1'
    FROM (
        SELECT DISTINCT ON (campaign_id) * FROM campaign_budgets
        ORDER BY _time_extracted DESC, COLUMNS(*) DESC
    )
    LEFT JOIN settings USING (account_id)
    LEFT JOIN pg_timezone_names() zones ON zones.name = timezone_name AND zones.name LIKE '%/%'
), periods AS (
    SELECT *, timezone(zone_name, starts_at)::DATE AS first_day,
        timezone(zone_name, stops_at)::DATE AS last_day,
        timezone(zone_name, TIMESTAMPTZ '2025-06-06 06:00:00Z')::DATE AS today,
        if(first_day <= last_day, generate_series(first_day, last_day, INTERVAL 1 DAY), NULL) AS days,
        [day FOR day IN days IF day < today] AS elapsed
    FROM plans
), spent AS (
    SELECT p.campaign_id, sum(spend) AS spend
    FROM standing JOIN chain c USING (ad_id) JOIN periods p ON p.campaign_id = c.campaign_id
    WHERE source = 'insights_ad' AND list_contains(elapsed, date::TIMESTAMP)
    GROUP BY 1
)
SELECT campaign_id, account_id, currency, first_day, last_day, today,
    len(elapsed) AS days_elapsed, len(days) - days_elapsed AS days_remaining,
    CASE WHEN days IS NULL THEN NULL WHEN lifetime > 0 THEN lifetime
        WHEN daily > 0 THEN daily * len(days) END AS budget,
    if(days IS NULL, NULL, coalesce(spend, 0)) AS cost,
    round(budget - cost, 4) AS remaining_budget,
    remaining_budget / nullif(days_remaining, 0) AS daily_allowance,
    cost / nullif(days_elapsed, 0) * len(days) AS projected_cost, projected_cost / budget AS pace
FROM periods LEFT JOIN spent USING (campaign_id)
