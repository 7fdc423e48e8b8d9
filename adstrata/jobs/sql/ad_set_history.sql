SELECT id::BIGINT AS id, name, account_id::BIGINT AS account_id, updated_time,
    campaign_id::BIGINT AS campaign_id, created_time, tenant,
    md5(to_json([id, name, account_id, updated_time, campaign_id, created_time, tenant]))
        AS row_hash
FROM (
    SELECT DISTINCT ON (id::BIGINT) * FROM adsets
    WHERE try_cast(regexp_extract(
        coalesce(COLUMNS(['id', 'account_id', 'campaign_id']), '0'), '^ *[+-]?\d+ *$'
    ) AS BIGINT) IS NOT NULL
    ORDER BY _time_extracted >= TIMESTAMPTZ '2025-05-20 00:00:00+00' DESC,
        updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC
)
