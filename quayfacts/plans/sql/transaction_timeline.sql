-- uses: resolved_sessions, unified_schedules
WITH entries(transaction_id, tie_order, entry_type, entry_id, entry_at, detail) AS (
    SELECT transaction_id, if(schedule_kind = 'transaction', 1, 2), schedule_kind || '_schedule',
           schedule_id, created_at, target_type
    FROM unified_schedules
    UNION SELECT transaction_id, 3, 'session', id, created_at, status FROM resolved_sessions
    UNION SELECT transaction_id, 4, 'event', id, created_at, source FROM container_events
)
SELECT transaction_id, row_number() OVER history AS entry_number, entry_type, entry_id, entry_at, detail,
       date_sub('second', lag(entry_at) OVER history, entry_at) AS gap_seconds
FROM entries
WHERE transaction_id IS NOT NULL
WINDOW history AS (PARTITION BY transaction_id ORDER BY entry_at, tie_order, entry_id)
