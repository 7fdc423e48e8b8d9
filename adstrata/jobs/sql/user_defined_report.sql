SELECT date_trunc('week', date)::DATE AS week, c.account_id, c.account_name, utm_campaign,
    object_type AS format, sum(spend) AS cost,
    sum(value) FILTER (measure = 'actions' AND action_type = 'link_click') AS visits,
    sum(value) FILTER (measure = 'actions' AND action_type = 'add_to_cart') AS carts,
    sum(value) FILTER (measure = 'actions' AND action_type = 'purchase') AS orders,
    sum(value) FILTER (measure = 'action_values' AND action_type = 'purchase') AS revenue,
    cost / nullif(orders, 0) AS cost_per_order, TIMESTAMP '2025-06-06 08:00:00' AS last_synced_at
FROM rows_and_elements
LEFT JOIN chain c USING (ad_id)
LEFT JOIN creative_details USING (creative_id)
WHERE source = 'insights_ad'
GROUP BY 1, 2, 3, 4, 5
