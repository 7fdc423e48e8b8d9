SELECT id AS ad_id, fetched AS changed_at, attribute, lag(new_value) OVER timeline AS old_value,
    new_value
FROM (SELECT * FROM offers WHERE entity = 'ads')
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
    account_id, campaign_id, adset_id, name, effective_status, updated_time, created_time, tenant
))
WINDOW timeline AS (PARTITION BY id, attribute ORDER BY fetched)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
