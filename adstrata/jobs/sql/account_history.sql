SELECT id, account_id::BIGINT AS account_id, created_time, name, tenant,
    md5(to_json([id, account_id, created_time, name, tenant])) AS row_hash
FROM (
    SELECT DISTINCT ON (id) * FROM adaccounts
    WHERE try_cast(regexp_extract(coalesce(account_id, '0'), '^ *[+-]?\d+ *$') AS BIGINT) NOTNULL
    ORDER BY _time_extracted DESC, COLUMNS(*) DESC
)
