WITH models AS (
    SELECT *, unnest(CASE
        WHEN source IN ('insights_ad', 'insights_breakdown')
            THEN ['base', 'actions', 'action_values', 'conversions', 'conversion_values']
        WHEN source = 'insights_campaign' THEN ['base', 'actions', 'action_values']
        ELSE ['base', 'actions']
    END) AS model
    FROM newest_runs
), loaded AS (
    SELECT source, feed, run_id, 'base' AS model, date FROM standing
    UNION ALL SELECT source, feed, run_id, measure, date FROM elements
    UNION ALL SELECT source, feed, run_id, measure, date FROM pairs
)
SELECT source, feed, model, count(date) AS row_count
FROM models LEFT JOIN loaded USING (source, feed, run_id, model)
GROUP BY ALL
UNION ALL SELECT 'adaccounts', '', 'history', count(*) FROM account_history
UNION ALL SELECT 'campaigns', '', 'history', count(*) FROM campaign_history
UNION ALL SELECT 'adsets', '', 'history', count(*) FROM ad_set_history
UNION ALL SELECT 'ads', '', 'history', count(*) FROM ad_history
UNION ALL SELECT 'creatives', '', 'history', count(DISTINCT id) FROM creatives
UNION ALL SELECT 'adimages', '', 'history', count(DISTINCT id) FROM adimages
UNION ALL SELECT 'customconversions', '', 'history', count(DISTINCT id) FROM customconversions
