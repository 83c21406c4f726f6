-- uses: schedule_exports
SELECT * EXCLUDE (schedule_kind, is_update, is_current, transaction_id, context)
FROM schedule_exports
WHERE is_current AND schedule_kind = 'shipment'
