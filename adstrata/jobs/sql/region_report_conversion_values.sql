SELECT ad_id, date, account_id, conversion_type, conversion_value, segment AS region, tenant,
    md5(to_json([ad_id, date::VARCHAR, account_id, segment, conversion_type])) AS row_hash,
    fetched AS synced_at
FROM pairs
WHERE measure = 'conversion_values'
