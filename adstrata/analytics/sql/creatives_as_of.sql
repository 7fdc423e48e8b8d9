SELECT id AS creative_id, account_id, name, status, title, body, call_to_action_type, link_url,
    image_hash, effective_from, effective_to
FROM creative_history
WHERE effective_from <= TIMESTAMP '2025-04-30 12:00:00'
QUALIFY effective_from = max(effective_from) OVER (PARTITION BY id)
