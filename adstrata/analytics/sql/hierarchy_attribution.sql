WITH costed AS (
    SELECT *, sum(spend) OVER (PARTITION BY level, entity_id) AS entity_cost
    FROM levels
    WHERE source = 'insights_ad'
)
SELECT level, entity_id, entity_name, measure, action_type, sum(value) AS total,
    sum(inline) AS inline_total, sum(_7_d_click) AS click_attributed,
    sum(_1_d_view) AS view_attributed, min(entity_cost) AS cost,
    100 * inline_total / nullif(total, 0) AS inline_percentage,
    100 * click_attributed / nullif(total, 0) AS click_attribution_percentage,
    100 * view_attributed / nullif(total, 0) AS view_attribution_percentage
FROM costed
WHERE measure IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
