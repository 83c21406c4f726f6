-- Both schedule tables as one, with scope, end of span and pending flag. Shipments are not expanded.
SELECT * EXCLUDE (id), id AS schedule_id,
       upper(target_type) AS scope,
       ifnull(terminated_at, _export_timestamp) AS span_end,
       CASE WHEN next_refresh_at IS NULL OR last_refresh_at >= next_refresh_at OR status = 'terminated' THEN false
            WHEN status IS NOT NULL THEN true
       END AS is_refresh_pending
FROM (
    SELECT 'transaction' AS schedule_kind, * FROM transaction_schedules
    UNION ALL BY NAME
    SELECT 'shipment' AS schedule_kind, * FROM shipment_schedules
)
