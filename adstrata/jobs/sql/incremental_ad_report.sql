-- A run may straddle the cutoff, so the first execution's restatement is worked out on its own.
WITH early AS (
    SELECT *, min(date) OVER (PARTITION BY run_id) AS min_date,
        max(date) OVER (PARTITION BY run_id) AS max_date
    FROM insight_rows
    WHERE source = 'insights_ad' AND is_valid AND fetched < TIMESTAMP '2025-05-20'
), executions AS (
    SELECT *, TIMESTAMP '2025-05-20' AS last_synced_at
    FROM early r
    ANTI JOIN (SELECT DISTINCT account, run_id, min_date, max_date FROM early) s
        ON s.account = r.account AND s.run_id > r.run_id
            AND r.date BETWEEN s.min_date AND s.max_date
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-06-06 06:00:00' AS last_synced_at
    FROM standing
    WHERE source = 'insights_ad' AND date > (SELECT coalesce(max(date), '1970-01-01') FROM early)
), ad_days AS (
    SELECT date, ad_id, last_synced_at,
        sum(spend) AS cost, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM executions
    WHERE date > '1970-01-01'
    GROUP BY ALL
)
SELECT date, ad_id, ad_name, ad_set_id, ad_set_name, campaign_id, campaign_name, account_id,
    account_name, creative_id, image_url, campaign_start_date, campaign_end_date,
    cost, clicks, impressions, NULL::DOUBLE AS conversions, last_synced_at,
    max(date) OVER (PARTITION BY last_synced_at) AS last_data_date, md5(date || ad_id) AS row_hash
FROM ad_days LEFT JOIN chain USING (ad_id) LEFT JOIN creative_details USING (creative_id)
