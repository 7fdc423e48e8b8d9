SELECT feed, ad_id, date, md5(to_json([ad_id, date::VARCHAR, account_id, segment])) AS row_hash,
    fetched AS synced_at, account AS account_id, clicks, impressions, spend, segment, tenant
FROM standing
WHERE source = 'insights_breakdown_monthly'
