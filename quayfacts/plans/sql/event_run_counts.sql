-- uses: event_sessions
SELECT event_id, count(DISTINCT session_id) AS run_count, max(session_at) AS latest_run_at
FROM event_sessions
WHERE is_run
GROUP BY ALL
