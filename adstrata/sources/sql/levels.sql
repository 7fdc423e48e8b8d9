-- Standing rows and their elements, each once per level of its ad's chain.
SELECT r.*, unnest(['creative', 'campaign', 'account']) AS level,
    unnest([c.creative_id, c.campaign_id, c.account_id]) AS entity_id,
    unnest([d.creative_name, c.campaign_name, c.account_name]) AS entity_name
FROM rows_and_elements r
LEFT JOIN chain c USING (ad_id)
LEFT JOIN creative_details d USING (creative_id)
