-- Outcomes per known target and clock hour.
-- uses: distinct_sessions
SELECT target_type, target_id, date_trunc('hour', created_at) AS hour_start, count(*) AS session_count,
       count(*) FILTER (successful) AS successful_count, count(*) FILTER (no_data) AS no_data_count,
       count(*) FILTER (failed) AS failed_count,
       failed_count >= 3 AND 5 * failed_count >= 4 * session_count AS is_down
FROM distinct_sessions
WHERE target_id IS NOT NULL
GROUP BY target_type, target_id, hour_start
