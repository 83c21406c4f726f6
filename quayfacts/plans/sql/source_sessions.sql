SELECT id, created_at, context, status, terminal_id, shipping_line_id, transaction_id, shipment_id,
       _export_timestamp
FROM scraping_sessions
