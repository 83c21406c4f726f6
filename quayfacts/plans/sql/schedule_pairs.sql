-- Every schedule row with each session row that belongs to it, or once without a session.
-- uses: member_schedules, resolved_sessions
SELECT m.*, s.id AS session_id, s.created_at AS session_created_at, s.status AS session_status,
       CASE WHEN s.id IS NULL THEN NULL
            WHEN s.created_at < m.created_at THEN 'early'
            WHEN s.created_at <= m.span_end THEN 'in_scope'
            ELSE 'late'
       END AS punctuality,
       if(s.created_at >= m.next_refresh_at, s.created_at, NULL) AS session_after_next_refresh_created_at
FROM member_schedules m
LEFT JOIN (SELECT *, upper(context) AS scope FROM resolved_sessions) s USING (transaction_id, target_id, scope)
