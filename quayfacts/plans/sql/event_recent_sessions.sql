-- uses: event_sessions
SELECT event_id,
       row_number() OVER (PARTITION BY event_id ORDER BY session_at DESC, session_id DESC)::INT AS recency_rank,
       session_id, session_at AS session_created_at, status AS session_status,
       date_sub('second', session_at, event_at) AS age_seconds
FROM (SELECT DISTINCT * FROM event_sessions WHERE session_at <= event_at)
QUALIFY recency_rank <= 5
