SELECT feed, account_key AS account_id, account_name, date,
    md5(to_json([account_id, date::VARCHAR, publisher_platform])) AS row_hash,
    fetched AS synced_at, impressions, reach, spend, clicks, frequency, publisher_platform
FROM account_delivery
