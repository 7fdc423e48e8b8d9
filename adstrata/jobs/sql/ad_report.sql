SELECT ad_id, date, md5(to_json([ad_id, date::VARCHAR, account_id])) AS row_hash,
    account AS account_id, clicks, impressions, spend, run_id,
    TIMESTAMP '2025-06-06 06:00:00' AS loaded_at
FROM standing
WHERE source = 'insights_ad'
