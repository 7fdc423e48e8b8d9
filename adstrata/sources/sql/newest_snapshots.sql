-- The most recently updated snapshot of each campaign, ad set and ad.
WITH stacked AS (
    (SELECT DISTINCT ON (id) 'campaigns' AS entity, * FROM campaigns
        ORDER BY updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id) 'adsets' AS entity, * FROM adsets
        ORDER BY updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id) 'ads' AS entity, * FROM ads
        ORDER BY updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC)
)
SELECT *, if(try(json_type(creative, '$.id')) IN ('OBJECT', 'ARRAY'),
    NULL, try(creative ->> '$.id')) AS creative_id
FROM stacked
