-- The stacked schedules, repeated for each bridge row of their shipment.
-- uses: stacked_schedules
SELECT s.* REPLACE (ifnull(s.transaction_id, b.containertransaction_id) AS transaction_id)
FROM stacked_schedules s
LEFT JOIN shipment_transactions b USING (shipment_id)
