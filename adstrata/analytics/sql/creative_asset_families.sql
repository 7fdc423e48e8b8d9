-- Passes the least creative id along shared hashes until nothing changes.
WITH RECURSIVE own AS MATERIALIZED (
    SELECT id AS creative_id, image_hash FROM last_snapshots WHERE entity = 'creatives'
), uses AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM own
        UNION
        SELECT unnest(arg_max(listed, fetched)), string_split(id, ':')[2]
        FROM image_lists
        GROUP BY id
    )
    WHERE image_hash <> '' AND creative_id IN (SELECT creative_id FROM own)
), labels (creative_id, family_id) USING KEY (creative_id) AS (
    SELECT creative_id, creative_id FROM own
    UNION ALL
    SELECT other.creative_id, min(changed.family_id)
    FROM labels changed
    JOIN uses USING (creative_id)
    JOIN uses other USING (image_hash)
    JOIN recurring.labels known ON known.creative_id = other.creative_id
    WHERE changed.family_id < known.family_id
    GROUP BY 1
), families AS (
    SELECT family_id, count(DISTINCT creative_id) AS family_size,
        count(DISTINCT image_hash) AS image_count
    FROM labels LEFT JOIN uses USING (creative_id)
    GROUP BY ALL
)
SELECT creative_id, family_id, family_size, image_count FROM labels JOIN families USING (family_id)
