SELECT feed, segment, measure, action_type, sum(value) AS total, sum(inline) AS inline_total,
    sum(_7_d_click) AS click_attributed, sum(_1_d_view) AS view_attributed, avg(value) AS mean_value
FROM elements
WHERE source = 'insights_breakdown'
GROUP BY ALL
