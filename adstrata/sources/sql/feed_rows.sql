-- The two feeds that land as tables of their own, with the columns of the five insight tables.
SELECT * FROM landed_rows WHERE false
UNION ALL BY NAME SELECT 'insights_breakdown' AS source, 'device' AS feed,
    * RENAME (device_platform AS segment) FROM feed_device
UNION ALL BY NAME SELECT 'insights_breakdown' AS source, 'region' AS feed,
    * RENAME (region AS segment) FROM feed_region
