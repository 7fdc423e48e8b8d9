SELECT feed, ad_id, date, segment,
    sum(spend) AS spend, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(value) FILTER (measure = 'actions' AND action_type = 'link_click') AS link_clicks,
    sum(value) FILTER (measure = 'actions' AND action_type = 'lead') AS leads,
    sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS purchases,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS purchase_value
FROM rows_and_elements
WHERE source = 'insights_breakdown'
GROUP BY ALL
