SELECT s.created_at, s.id, s.context, s.status,
       ifnull(s.terminal_id, s.shipping_line_id) AS target_id,
       ifnull(s.transaction_id, b.containertransaction_id) AS transaction_id,
       if(s.transaction_id IS NULL, s.shipment_id, NULL) AS derived_from_shipment
FROM scraping_sessions s
LEFT JOIN shipment_transactions b ON b.shipment_id = if(s.transaction_id IS NULL, s.shipment_id, NULL)
