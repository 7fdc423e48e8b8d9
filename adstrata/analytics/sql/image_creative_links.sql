WITH numbered AS (
    SELECT *, row_number() OVER timeline AS number, lead(fetched) OVER timeline AS next_fetched
    FROM image_lists
    WINDOW timeline AS (PARTITION BY id ORDER BY fetched)
), series AS (
    SELECT *, number - row_number() OVER (PARTITION BY id, creative_id ORDER BY number) AS series
    FROM (SELECT *, unnest(listed) AS creative_id FROM numbered)
)
SELECT id AS image_id, creative_id, min(fetched) AS linked_from,
    last(next_fetched ORDER BY fetched) AS linked_to, linked_to IS NULL AS is_current
FROM series
GROUP BY id, creative_id, series
