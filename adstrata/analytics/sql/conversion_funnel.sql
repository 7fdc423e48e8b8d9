SELECT c.campaign_id, sum(spend) AS cost,
    coalesce(sum(value) FILTER (action_type = 'link_click'), 0) AS link_clicks,
    coalesce(sum(value) FILTER (action_type = 'view_content'), 0) AS content_views,
    coalesce(sum(value) FILTER (action_type = 'add_to_cart'), 0) AS carts,
    coalesce(sum(value) FILTER (action_type = 'initiate_checkout'), 0) AS checkouts,
    coalesce(sum(value) FILTER (action_type = 'purchase'), 0) AS purchases,
    content_views / nullif(link_clicks, 0) AS view_rate,
    carts / nullif(content_views, 0) AS cart_rate, checkouts / nullif(carts, 0) AS checkout_rate,
    purchases / nullif(checkouts, 0) AS purchase_rate,
    cost / nullif(purchases, 0) AS cost_per_purchase
FROM rows_and_elements LEFT JOIN chain c USING (ad_id)
WHERE source = 'insights_ad' AND coalesce(measure, 'actions') = 'actions'
GROUP BY 1
