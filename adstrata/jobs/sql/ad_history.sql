SELECT id::BIGINT AS id, account_id::BIGINT AS account_id, campaign_id::BIGINT AS campaign_id,
    adset_id::BIGINT AS ad_set_id, creative_id, updated_time, created_time, name,
    effective_status, tenant,
    md5(to_json([id, account_id, campaign_id, adset_id, creative_id, updated_time, created_time,
        name, effective_status, tenant])) AS row_hash
FROM (
    SELECT DISTINCT ON (id::BIGINT) * FROM accepted_ads
    ORDER BY _time_extracted >= TIMESTAMPTZ '2025-05-20 00:00:00+00' DESC,
        updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC
)
