SELECT feed, ad_id, date,
    md5(to_json([ad_id, date::VARCHAR, account_id, action_type, segment])) AS row_hash,
    if(feed = 'dma', NULL, fetched) AS synced_at, account_key AS account_id,
    action_type, value, inline, _7_d_click, _1_d_view, segment, tenant
FROM elements
WHERE source = 'insights_breakdown' AND measure = 'action_values'
