-- uses: event_sessions
SELECT event_id,
       row_number() OVER (PARTITION BY event_id ORDER BY session_at DESC, session_id DESC)::INT AS run_rank,
       session_id, session_at AS session_created_at, status = 'COMPLETED' AS succeeded
FROM event_sessions
WHERE is_run AND is_recent
QUALIFY run_rank <= 2
