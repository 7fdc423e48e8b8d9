SELECT campaign_id, sum(spend) AS total_spend, sum(value) AS total_value,
    sum(inline) AS inline_value, sum(_7_d_click) AS click_attributed_value,
    sum(_1_d_view) AS view_attributed_value,
    total_value / total_spend AS overall_roas, inline_value / total_spend AS inline_roas,
    click_attributed_value / total_spend AS click_roas,
    view_attributed_value / total_spend AS view_roas
FROM rows_and_elements
WHERE source = 'insights_campaign' AND measure IS DISTINCT FROM 'actions' AND date >= '2025-03-06'
GROUP BY campaign_id
HAVING total_spend > 0 AND count(action_type) > 0
ORDER BY overall_roas DESC
