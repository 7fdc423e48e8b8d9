-- The snapshot of each entity that was fetched last.
SELECT * FROM snapshots QUALIFY fetched = max(fetched) OVER (PARTITION BY entity, id)
