SELECT id, account_id, name, creation_time, last_fired_time, tenant, effective_from,
    count(*) OVER (PARTITION BY id) AS version_count
FROM custom_conversions_history
QUALIFY is_current
