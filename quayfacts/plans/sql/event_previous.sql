-- uses: event_sessions, event_origin
SELECT event_id, session_id AS previous_session_id, session_at AS previous_session_created_at
FROM event_sessions
LEFT JOIN event_origin USING (event_id)
WHERE is_run AND (origin_session_id IS NULL OR session_at < origin_session_created_at)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY session_at DESC, session_id DESC) = 1
