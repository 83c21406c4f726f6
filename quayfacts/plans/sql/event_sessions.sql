-- Every pair of an event and a session row of its container, target and scope, at any time.
-- uses: scoped_events, resolved_sessions
SELECT e.id AS event_id, e.created_at AS event_at, e.is_recent,
       s.id AS session_id, s.created_at AS session_at, s.status,
       s.created_at <= e.created_at AND s.status IN ('COMPLETED', 'NO_DATA_FOUND') AS is_run
FROM scoped_events e
JOIN (SELECT *, context AS scope FROM resolved_sessions) s USING (transaction_id, target_id, scope)
