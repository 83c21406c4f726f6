-- uses: member_schedules
SELECT DISTINCT schedule_kind, schedule_id, unnest(list_distinct([
    if(target_id IS NULL, 'no_target', NULL),
    if(scope IN ('SSL', 'GATE', 'PICKUP'), NULL, 'unknown_target_type'),
    if(terminated_at < created_at, 'ends_before_start', NULL),
    if(status IS NULL, 'no_status', NULL),
    if(status = 'terminated' AND terminated_at IS NULL, 'missing_end', NULL),
    if(status <> 'terminated' AND terminated_at IS NOT NULL, 'unexpected_end', NULL),
    if(transaction_id IS NULL, 'empty_shipment', NULL)
])) AS broken_rule
FROM member_schedules
