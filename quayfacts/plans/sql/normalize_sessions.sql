SELECT id, created_at, context, status,
       if(terminal_id IS NULL, 'shipping_line', 'terminal') AS target_type,
       ifnull(terminal_id, shipping_line_id) AS target_id,
       if(transaction_id IS NULL, 'shipment', 'transaction') AS entity_type,
       ifnull(transaction_id, shipment_id) AS entity_id,
       if(status = 'COMPLETED', created_at, NULL) AS origin_candidate_created_at,
       if(status IN ('COMPLETED', 'NO_DATA_FOUND'), created_at, NULL) AS previous_candidate_created_at,
       _export_timestamp
FROM scraping_sessions
