-- Instead of landed_rows: feed_rows
WITH named AS (
    SELECT 'feed_' || feed AS source, model, account_key AS account_id, date, segment,
        count(*) AS row_count, sum(amount) AS amount, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions
    FROM model_rows
    GROUP BY feed, 2, 3, 4, 5
), models AS (
    SELECT source, 0 AS row_count,
        unnest(['base', 'actions', 'action_values', 'conversions', 'conversion_values']) AS model
    FROM (VALUES ('feed_device'), ('feed_region')) landed(source)
)
SELECT * FROM named UNION ALL BY NAME SELECT * FROM models ANTI JOIN named USING (source, model)
