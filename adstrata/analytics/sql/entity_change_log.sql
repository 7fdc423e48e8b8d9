WITH texts AS (
    SELECT fetched, COLUMNS(* EXCLUDE (
        fetched, _time_extracted, pause, run,
        start_time, stop_time, asset_feed_spec_link_urls, run_id
    ))::VARCHAR
    FROM offers
    WHERE entity <> 'ads'
)
SELECT entity, id, fetched AS changed_at, attribute, lag(new_value) OVER timeline AS old_value,
    new_value
FROM texts
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (entity, id, fetched))))
WHERE (entity, attribute) <> ('customconversions', 'tenant')
WINDOW timeline AS (PARTITION BY entity, id, attribute ORDER BY fetched)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
