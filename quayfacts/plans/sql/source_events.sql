SELECT id, created_at, transaction_id, source, shipping_line_id, terminal_id
FROM container_events
