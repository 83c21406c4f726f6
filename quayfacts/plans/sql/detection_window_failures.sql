-- uses: event_windows, event_sessions
SELECT event_id, window_seconds, count(DISTINCT session_id) AS failed_session_count,
       min(session_at) AS first_failed_at,
       max(date_sub('second', session_at, origin_session_created_at)) AS lost_seconds
FROM event_windows
JOIN event_sessions ON event_id = id
WHERE status IN ('FAILED', 'ABORTED')
  AND session_at > previous_session_created_at AND session_at < origin_session_created_at
GROUP BY ALL
