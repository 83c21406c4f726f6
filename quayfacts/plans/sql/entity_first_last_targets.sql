-- uses: distinct_sessions
SELECT entity_type, entity_id, context,
       count(DISTINCT target_id) AS distinct_target_count,
       first(target_id ORDER BY created_at, id) AS first_session_target,
       first(target_id ORDER BY created_at, id) FILTER (successful) AS first_successful_session_target,
       last(target_id ORDER BY created_at, id) AS last_session_target,
       last(target_id ORDER BY created_at, id) FILTER (successful) AS last_successful_session_target
FROM distinct_sessions
GROUP BY ALL
