SELECT campaign_id, date, md5(to_json([campaign_id, date::VARCHAR, account_id])) AS row_hash,
    account_id, account_name, campaign_name, clicks, impressions, spend, reach, frequency, run_id,
    TIMESTAMP '2025-06-06 06:00:00' AS loaded_at
FROM standing
WHERE source = 'insights_campaign'
