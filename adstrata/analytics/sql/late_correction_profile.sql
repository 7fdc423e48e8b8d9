WITH observations AS (
    SELECT ad_id, date, run_id, (max(fetched)::DATE - date)::INTEGER AS age_days,
        coalesce(sum(spend), 0) AS spend,
        coalesce(sum(value) FILTER (measure = 'actions' AND action_type = 'purchase'), 0)
            AS purchases
    FROM (SELECT * FROM valid_rows UNION ALL BY NAME SELECT * FROM valid_elements)
    WHERE source = 'insights_ad'
    GROUP BY ad_id, date, run_id
), finals AS (
    SELECT * FROM observations QUALIFY run_id = max(run_id) OVER (PARTITION BY ad_id, date)
)
SELECT o.age_days, count(*) AS observations,
    sum(o.spend) AS spend_then, sum(f.spend) AS spend_final,
    sum(o.purchases) AS purchases_then, sum(f.purchases) AS purchases_final,
    spend_then / nullif(spend_final, 0) AS spend_completeness,
    purchases_then / nullif(purchases_final, 0) AS purchase_completeness
FROM observations o JOIN finals f ON f.ad_id = o.ad_id AND f.date = o.date AND f.run_id > o.run_id
GROUP BY 1
