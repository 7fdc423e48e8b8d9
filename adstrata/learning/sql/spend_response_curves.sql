SELECT c.campaign_id, count(*) AS points, regr_slope(ln(impressions), ln(spend)) AS elasticity,
    regr_intercept(ln(impressions), ln(spend)) AS intercept, pow(2, elasticity) AS doubling_gain
FROM standing JOIN chain c USING (ad_id)
WHERE source = 'insights_ad' AND spend > 0 AND impressions > 0 AND c.campaign_id IS NOT NULL
GROUP BY 1
HAVING points >= 10 AND count(DISTINCT spend) > 1
