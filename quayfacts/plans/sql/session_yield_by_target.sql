-- uses: distinct_sessions, event_origin
SELECT target_type, target_id, context, count(DISTINCT id) AS session_count,
       count(DISTINCT id) FILTER (successful) AS successful_count,
       count(DISTINCT origin_session_id) AS productive_count, count(event_id) AS event_count,
       productive_count / nullif(successful_count, 0) AS productive_share
FROM distinct_sessions
LEFT JOIN event_origin ON origin_session_id = id
GROUP BY target_type, target_id, context
