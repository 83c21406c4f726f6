-- uses: distinct_sessions
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY target_type, target_id ORDER BY epoch_us(created_at) RANGE 3599999999 PRECEDING
    ) AS sessions_in_hour
    FROM distinct_sessions
    WHERE target_id IS NOT NULL
)
SELECT target_type, target_id, created_at::DATE AS day, count(*) AS session_count,
       max(sessions_in_hour) AS peak_load,
       first(created_at ORDER BY sessions_in_hour DESC, created_at) AS peak_at
FROM loads
GROUP BY ALL
