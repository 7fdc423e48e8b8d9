WITH totals AS (
    SELECT account AS account_id, creative_id,
        coalesce(sum(value) FILTER (measure = 'actions'), 0) AS purchases,
        coalesce(sum(value) FILTER (measure = 'action_values'), 0) AS purchase_value,
        coalesce(sum(spend), 0) AS cost, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM rows_and_elements JOIN chain USING (ad_id)
    WHERE source = 'insights_ad' AND coalesce(action_type, 'purchase') = 'purchase'
        AND account IS NOT NULL AND creative_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY purchases DESC, clicks DESC, creative_id)
        ::INTEGER AS place,
    creative_id, creative_name, object_type, purchases, purchase_value, cost, clicks,
    purchase_value / nullif(cost, 0) AS roas
FROM totals LEFT JOIN creative_details USING (creative_id)
QUALIFY place <= 5
