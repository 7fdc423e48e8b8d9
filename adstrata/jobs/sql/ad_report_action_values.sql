SELECT ad_id, date, md5(to_json([ad_id, date::VARCHAR, account_id, action_type])) AS row_hash,
    account AS account_id, action_type, value, inline, _7_d_click, _1_d_view
FROM elements
WHERE source = 'insights_ad' AND measure = 'action_values'
