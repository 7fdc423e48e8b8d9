WITH opened AS (
    SELECT *, md5(to_json([account_id, id, name, creation_time, last_fired_time])) AS row_hash
    FROM offers
    WHERE entity = 'customconversions'
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY id ORDER BY fetched)
)
SELECT account_id, id, name, creation_time, last_fired_time, tenant, fetched AS effective_from,
    lead(fetched) OVER (PARTITION BY id ORDER BY fetched) AS effective_to,
    effective_to IS NULL AS is_current, row_hash
FROM opened
