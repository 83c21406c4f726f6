-- A period begins at each start that no earlier span reaches.
-- uses: schedule_spans
WITH beginnings AS (
    SELECT DISTINCT transaction_id, scope, created_at AS period_start
    FROM schedule_spans s
    WHERE NOT EXISTS (
        FROM schedule_spans o
        WHERE o.transaction_id = s.transaction_id AND o.scope = s.scope
          AND o.created_at < s.created_at AND o.span_end >= s.created_at
    )
),
periods AS (
    SELECT s.transaction_id, s.scope, period_start, max(span_end) AS period_end, count(*) AS schedule_count
    FROM schedule_spans s
    ASOF JOIN beginnings b ON b.transaction_id = s.transaction_id AND b.scope = s.scope AND s.created_at >= period_start
    GROUP BY ALL
)
SELECT *, date_sub('second', lag(period_end) OVER (PARTITION BY transaction_id, scope ORDER BY period_start), period_start)
          AS gap_seconds
FROM periods
