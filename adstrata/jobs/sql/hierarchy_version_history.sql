WITH opened AS (
    SELECT *, to_json([account_id, campaign_id, adset_id, name, effective_status, updated_time,
        created_time, tenant]) AS state
    FROM offers
    WHERE entity IN ('adaccounts', 'campaigns', 'adsets', 'ads')
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity, id ORDER BY fetched)
)
SELECT entity, id, row_number() OVER newest_first AS recency, name, account_id, tenant,
    fetched AS effective_from, lag(fetched) OVER newest_first AS effective_to,
    effective_to IS NULL AS is_current
FROM opened
WINDOW newest_first AS (PARTITION BY entity, id ORDER BY fetched DESC)
