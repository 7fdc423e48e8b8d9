SELECT md5(to_json([ad_id, date::VARCHAR, account_id])) AS row_hash, ad_id, date, account_id,
    clicks, impressions, spend, fetched AS synced_at,
    count(*) OVER (PARTITION BY ad_id, date, account_id) AS copies
FROM standing
WHERE source = 'insights_ad'
QUALIFY row_number() OVER (
    PARTITION BY ad_id, date, account_id
    ORDER BY fetched DESC, spend DESC, impressions DESC, clicks DESC
) = 1
