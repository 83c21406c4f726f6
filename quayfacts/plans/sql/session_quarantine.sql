SELECT DISTINCT id AS session_id, unnest(list_distinct([
    if(terminal_id IS NULL AND shipping_line_id IS NULL, 'no_target', NULL),
    if(terminal_id IS NOT NULL AND shipping_line_id IS NOT NULL, 'two_targets', NULL),
    if(transaction_id IS NULL AND shipment_id IS NULL, 'no_entity', NULL),
    if(transaction_id IS NOT NULL AND shipment_id IS NOT NULL, 'two_entities', NULL),
    if(transaction_id IS NULL AND shipment_id IS NOT NULL AND has_members IS NULL, 'empty_shipment', NULL),
    if(context IN ('SSL', 'GATE', 'PICKUP'), NULL, 'unknown_context'),
    if(status IN ('COMPLETED', 'NO_DATA_FOUND', 'FAILED', 'ABORTED', 'IN_PROGRESS'), NULL, 'unknown_status'),
    if(created_at > _export_timestamp, 'after_export', NULL)
])) AS broken_rule
FROM scraping_sessions
LEFT JOIN (SELECT DISTINCT shipment_id, true AS has_members FROM shipment_transactions) USING (shipment_id)
