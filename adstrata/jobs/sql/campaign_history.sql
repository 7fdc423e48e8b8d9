SELECT id, name, account_id, updated_time, created_time, tenant,
    md5(to_json([id, name, account_id, updated_time, created_time, tenant])) AS row_hash
FROM (
    SELECT DISTINCT ON (id) * FROM campaigns
    ORDER BY _time_extracted >= TIMESTAMPTZ '2025-05-20 00:00:00+00' DESC,
        updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC
)
