-- uses: distinct_sessions
SELECT s.id AS session_id, s.created_at, date_sub('second', s.created_at, s._export_timestamp) AS age_seconds,
       first(r.id ORDER BY r.created_at, r.id) FILTER (r.created_at > s.created_at) AS successor_session_id,
       min(r.created_at) FILTER (r.created_at > s.created_at) AS successor_created_at
FROM distinct_sessions s
LEFT JOIN (FROM distinct_sessions WHERE finished) r USING (entity_type, entity_id, target_type, target_id, context)
WHERE s.status = 'IN_PROGRESS' AND s._export_timestamp > s.created_at + INTERVAL 1 HOUR
GROUP BY s.id, s.created_at, s._export_timestamp
