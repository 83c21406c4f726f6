-- uses: schedule_pairs
WITH spans AS (SELECT * FROM schedule_pairs WHERE created_at <= span_end),
moments(schedule_kind, schedule_id, transaction_id, moment, what) AS (
    SELECT schedule_kind, schedule_id, transaction_id, created_at, 'start' FROM spans
    UNION SELECT schedule_kind, schedule_id, transaction_id, span_end, 'end' FROM spans
    UNION SELECT schedule_kind, schedule_id, transaction_id, session_created_at, session_id::VARCHAR
    FROM spans
    WHERE punctuality = 'in_scope' AND session_status = 'COMPLETED'
),
gaps AS (
    SELECT schedule_kind, schedule_id, transaction_id, count(*) OVER span - 2 AS success_count,
           lag(moment) OVER (span ORDER BY moment) AS blind_start, moment AS blind_end
    FROM moments
    WINDOW span AS (PARTITION BY schedule_kind, schedule_id, transaction_id)
)
SELECT *, date_sub('second', blind_start, blind_end) AS blind_seconds
FROM gaps
WHERE blind_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY schedule_kind, schedule_id, transaction_id
    ORDER BY epoch_us(blind_end) - epoch_us(blind_start) DESC, blind_start
) = 1
