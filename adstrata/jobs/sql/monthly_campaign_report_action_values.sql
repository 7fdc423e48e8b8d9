SELECT campaign_id, date,
    md5(to_json([campaign_id, date::VARCHAR, account_id, action_type])) AS row_hash,
    account_id, action_type, value, inline, _7_d_click, _1_d_view
FROM elements
WHERE source = 'insights_campaign' AND measure = 'action_values'
