-- uses: event_sessions
SELECT event_id, session_id AS origin_session_id, session_at AS origin_session_created_at
FROM event_sessions
WHERE is_run AND status = 'COMPLETED'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY session_at DESC, session_id DESC) = 1
