-- uses: distinct_sessions
WITH daily AS (
    SELECT target_type, target_id, context, created_at::DATE AS day, count(*) AS session_count,
           count(*) FILTER (successful) AS successful_count, count(*) FILTER (no_data) AS no_data_count,
           count(*) FILTER (failed) AS failed_count
    FROM distinct_sessions
    GROUP BY ALL
)
SELECT *, failed_count / session_count AS failure_rate,
       sum(failed_count) OVER last_week / sum(session_count) OVER last_week AS failure_rate_7d
FROM daily
WINDOW last_week AS (PARTITION BY target_type, target_id, context ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
