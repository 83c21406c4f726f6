-- uses: scoped_events
WITH repeats AS (
    SELECT id
    FROM container_events
    QUALIFY id > min(id) OVER (PARTITION BY created_at, transaction_id, source, shipping_line_id, terminal_id, data)
)
SELECT id AS event_id, 'unknown_source' AS broken_rule FROM scoped_events WHERE scope IS NULL
UNION ALL SELECT id, 'no_transaction' FROM scoped_events WHERE transaction_id IS NULL
UNION ALL SELECT id, 'no_target' FROM scoped_events WHERE target_id IS NULL
UNION ALL SELECT id, 'recorded_again' FROM repeats
