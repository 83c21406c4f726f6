SELECT id, created_at, transaction_id, scope,
       if(source = 'shipping line', shipping_line_id, terminal_id) AS target_id,
       created_at >= TIMESTAMP '2024-01-15' AS is_recent
FROM container_events
LEFT JOIN (
    VALUES ('shipping line', 'SSL'), ('individual gate', 'GATE'), ('bulk gate', 'GATE'), ('pickup', 'PICKUP')
) scopes(source, scope) USING (source)
