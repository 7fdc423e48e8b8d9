-- Each entity's last snapshot in each run.
SELECT * FROM snapshots QUALIFY fetched = max(fetched) OVER (PARTITION BY entity, id, run)
