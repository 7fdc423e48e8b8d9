-- The snapshots of all seven entity tables, one per id and instant, with their run.
WITH stacked AS (
    (SELECT DISTINCT ON (id, _time_extracted) 'adaccounts' AS entity, *
        FROM adaccounts ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'campaigns' AS entity, *
        FROM campaigns ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'adsets' AS entity, *
        FROM adsets ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'ads' AS entity, *
        FROM ads ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'creatives' AS entity, *
        FROM creatives ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'adimages' AS entity, *
        FROM adimages ORDER BY COLUMNS(*) DESC)
    UNION ALL BY NAME (SELECT DISTINCT ON (id, _time_extracted) 'customconversions' AS entity, *
        FROM customconversions ORDER BY COLUMNS(*) DESC)
), paused AS (
    SELECT *, make_timestamp(epoch_us(_time_extracted)) AS fetched,
        epoch_us(_time_extracted) - lag(epoch_us(_time_extracted))
            OVER (PARTITION BY entity ORDER BY _time_extracted) AS pause
    FROM stacked
)
SELECT *,
    1 + count(*) FILTER (pause >= 121000000) OVER (PARTITION BY entity ORDER BY fetched) AS run
FROM paused
