SELECT id, account_id, name, status, creatives, updated_time, permalink_url, url_128, run_id,
    tenant, fetched AS effective_from, lead(fetched) OVER timeline AS effective_to,
    effective_to IS NULL AS is_current
FROM offers
WHERE entity = 'adimages'
WINDOW timeline AS (PARTITION BY id ORDER BY fetched)
QUALIFY row_number() OVER timeline % 2 = 1
