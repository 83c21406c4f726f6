-- uses: resolved_sessions, unified_schedules
WITH containers AS (
    SELECT transaction_id FROM resolved_sessions
    UNION SELECT transaction_id FROM unified_schedules
    UNION SELECT transaction_id FROM container_events
),
successes AS (
    SELECT transaction_id,
           max(created_at) FILTER (context = 'SSL') AS last_ssl_success_at,
           max(created_at) FILTER (context = 'GATE') AS last_gate_success_at,
           max(created_at) FILTER (context = 'PICKUP') AS last_pickup_success_at,
           date_sub('second', max(created_at), TIMESTAMP '2025-01-15') AS stale_seconds
    FROM resolved_sessions
    WHERE status = 'COMPLETED' AND context IN ('SSL', 'GATE', 'PICKUP') AND created_at <= TIMESTAMP '2025-01-15'
    GROUP BY transaction_id
),
last_events AS (
    SELECT transaction_id, max(created_at) AS last_event_at
    FROM container_events
    WHERE created_at <= TIMESTAMP '2025-01-15'
    GROUP BY transaction_id
),
pending AS (
    SELECT transaction_id, count(DISTINCT (schedule_kind, schedule_id)) AS pending_schedule_count
    FROM unified_schedules
    WHERE is_refresh_pending
    GROUP BY transaction_id
)
SELECT * REPLACE (ifnull(pending_schedule_count, 0) AS pending_schedule_count)
FROM containers
LEFT JOIN successes USING (transaction_id)
LEFT JOIN last_events USING (transaction_id)
LEFT JOIN pending USING (transaction_id)
WHERE transaction_id IS NOT NULL
