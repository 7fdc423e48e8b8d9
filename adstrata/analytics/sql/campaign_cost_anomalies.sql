WITH costs AS (
    SELECT c.campaign_id, date, sum(spend) AS cost
    FROM standing JOIN chain c USING (ad_id)
    WHERE source = 'insights_ad' AND c.campaign_id IS NOT NULL
    GROUP BY ALL
), idle AS (
    SELECT campaign_id, date
    FROM (SELECT campaign_id, min(date) AS first_date FROM costs GROUP BY 1)
    JOIN (SELECT DISTINCT date FROM costs) ON date > first_date
    EXCEPT SELECT campaign_id, date FROM costs
), days AS (
    SELECT * FROM costs UNION ALL SELECT *, 0 FROM idle
)
SELECT d.campaign_id, d.date, d.cost, avg(e.cost) AS usual_cost,
    (d.cost - usual_cost) / greatest(stddev_samp(e.cost), 0.1 * usual_cost, 1) AS deviations
FROM days d JOIN days e ON e.campaign_id = d.campaign_id AND d.date - e.date BETWEEN 1 AND 14
GROUP BY 1, 2, 3
HAVING count(e.cost) >= 7 AND abs(deviations) > 3
