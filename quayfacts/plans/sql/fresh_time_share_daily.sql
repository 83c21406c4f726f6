-- Counts the open schedules and fresh successes between every two moments at which anything changes.
-- uses: schedule_spans, resolved_sessions
WITH successes AS (
    SELECT transaction_id, upper(context) AS scope, target_id, created_at FROM resolved_sessions WHERE status = 'COMPLETED'
), changes AS (
    SELECT transaction_id, scope, target_id, created_at AS moment, 1 AS opened, 0 AS refreshed FROM schedule_spans
    UNION ALL SELECT transaction_id, scope, target_id, span_end, -1, 0 FROM schedule_spans
    UNION ALL SELECT transaction_id, scope, target_id, created_at, 0, 1 FROM successes
    UNION ALL SELECT transaction_id, scope, target_id, created_at + INTERVAL 24 HOUR, 0, -1 FROM successes
    UNION ALL SELECT transaction_id, scope, target_id,
                     unnest(range(created_at::DATE::TIMESTAMP, span_end, INTERVAL 1 DAY)), 0, 0
    FROM schedule_spans
), stretches AS (
    SELECT *, sum(opened) OVER so_far > 0 AS tracked, sum(refreshed) OVER so_far > 0 AS fresh,
           (epoch_us(lead(moment) OVER so_far) - epoch_us(moment)) / 3600e6 AS length
    FROM changes
    WHERE target_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY transaction_id, scope, target_id ORDER BY moment)
)
SELECT scope, target_id, moment::DATE AS day, count(DISTINCT transaction_id) AS transaction_count,
       transaction_count - count(DISTINCT transaction_id) FILTER (fresh) AS stale_transaction_count,
       sum(length) AS tracked_hours, sum(if(fresh, length, 0)) AS fresh_hours, fresh_hours / tracked_hours AS fresh_share
FROM stretches
WHERE tracked AND length > 0
GROUP BY scope, target_id, day
