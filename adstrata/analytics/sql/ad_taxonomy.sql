SELECT ad_id, ad_name, ad_set_id, ad_set_name, campaign_id, campaign_name, account_id, account_name,
    campaign_pos[1] AS campaign_pos_1, campaign_pos[2] AS campaign_pos_2,
    campaign_pos[3] AS campaign_pos_3, campaign_pos[4] AS campaign_pos_4,
    campaign_pos[5] AS campaign_pos_5,
    ad_set_pos[1] AS ad_set_pos_1, ad_set_pos[2] AS ad_set_pos_2, ad_set_pos[3] AS ad_set_pos_3,
    ad_set_pos[4] AS ad_set_pos_4, ad_set_pos[5] AS ad_set_pos_5,
    campaign_start_date, campaign_end_date
FROM chain
