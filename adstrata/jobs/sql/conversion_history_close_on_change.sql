-- Replays the loads one by one. After each, an id has a current version (held) or none.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT id, load, arg_max(fetched, run) AS fetched,
        arg_max(to_json([account_id, name, creation_time, last_fired_time]), run) AS state
    FROM (
        SELECT *, unnest(generate_series(run, last_run)) AS load
        FROM (SELECT *, max(run) OVER () AS last_run FROM offers WHERE entity = 'customconversions')
    )
    GROUP BY ALL
), replay AS (
    SELECT id, min(load) - 1 AS load, NULL::JSON AS held, NULL::TIMESTAMP AS opened,
        NULL::TIMESTAMP AS closed
    FROM offered
    GROUP BY id
    UNION ALL
    SELECT o.id, o.load, if(held <> state, NULL, state), if(held IS NULL, fetched, opened),
        if(held <> state, fetched, NULL)
    FROM replay r JOIN offered o ON o.id = r.id AND o.load = r.load + 1
)
SELECT o.id, account_id, name, creation_time, last_fired_time, tenant, opened AS effective_from,
    max(closed) AS effective_to, max(closed) IS NULL AS is_current
FROM replay r JOIN offers o ON entity = 'customconversions' AND o.id = r.id AND fetched = opened
GROUP BY ALL
