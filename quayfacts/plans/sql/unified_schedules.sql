-- uses: member_schedules
SELECT schedule_kind, schedule_id, created_at, target_id, target_type, search_type, status,
       transaction_id, terminated_at, termination_code, context, shipment_id AS derived_from_shipment,
       _export_timestamp, next_refresh_at, last_refresh_at, is_refresh_pending
FROM member_schedules
