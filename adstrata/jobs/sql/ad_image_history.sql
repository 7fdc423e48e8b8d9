WITH offered AS (
    SELECT id, account_id, created_time, creatives, hash, height,
        is_associated_creatives_in_adgroups, name, original_height, original_width, permalink_url,
        status, updated_time, url, url_128, width, run_id, tenant, fetched AS effective_from
    FROM offers
    WHERE entity = 'adimages'
), opened AS (
    SELECT *,
        md5(to_json([unpack(COLUMNS(* EXCLUDE (run_id, effective_from))::VARCHAR)])) AS row_hash
    FROM offered
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY id ORDER BY effective_from)
)
SELECT * EXCLUDE row_hash,
    lead(effective_from) OVER (PARTITION BY id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current, row_hash
FROM opened
