-- Each export of each schedule once, and whether it is the newest.
SELECT *, _export_timestamp = max(_export_timestamp) OVER (PARTITION BY schedule_kind, id) AS is_current
FROM (
    SELECT 'transaction' AS schedule_kind, false AS is_update, * FROM transaction_schedules
    UNION ALL BY NAME SELECT 'transaction' AS schedule_kind, true AS is_update, * FROM transaction_schedule_updates
    UNION ALL BY NAME SELECT 'shipment' AS schedule_kind, false AS is_update, * FROM shipment_schedules
    UNION ALL BY NAME SELECT 'shipment' AS schedule_kind, true AS is_update, * FROM shipment_schedule_updates
)
QUALIFY row_number() OVER (PARTITION BY schedule_kind, id, _export_timestamp ORDER BY is_update DESC) = 1
