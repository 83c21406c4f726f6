-- uses: current_transaction_schedules as transaction_schedules
-- uses: current_shipment_schedules as shipment_schedules
-- uses: stacked_schedules
SELECT schedule_kind, schedule_id, ifnull(transaction_id, shipment_id) AS entity_id, target_type, target_id,
       status, terminated_at, next_refresh_at, last_refresh_at, _export_timestamp, is_refresh_pending
FROM stacked_schedules
