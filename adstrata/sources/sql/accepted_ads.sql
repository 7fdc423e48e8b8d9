-- The ad snapshots whose ids are all integers or null.
SELECT *, if(try(json_type(creative, '$.id')) IN ('OBJECT', 'ARRAY'),
    NULL, try(creative ->> '$.id')) AS creative_id
FROM ads
WHERE regexp_full_match(
    coalesce(COLUMNS(['id', 'account_id', 'campaign_id', 'adset_id']), '0'), ' *[+-]?\d+ *'
) AND try_cast(
    coalesce(COLUMNS(['id', 'account_id', 'campaign_id', 'adset_id']), '0') AS BIGINT
) IS NOT NULL
