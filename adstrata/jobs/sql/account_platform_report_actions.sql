SELECT feed, account AS account_id, account_name, date,
    md5(to_json([account_id, date::VARCHAR, publisher_platform, action_type])) AS row_hash,
    fetched AS synced_at, publisher_platform, action_type, value, inline, _7_d_click, _1_d_view
FROM elements
WHERE source = 'insights_account'
