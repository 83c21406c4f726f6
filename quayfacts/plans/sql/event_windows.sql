-- Event timeliness with each event's scope, target, month, detection window and recording lag.
-- uses: event_timeliness, scoped_events
SELECT t.*, scope, target_id, date_trunc('month', t.created_at)::DATE AS event_month,
       date_sub('second', previous_session_created_at, origin_session_created_at) AS window_seconds,
       date_sub('second', origin_session_created_at, t.created_at) AS lag_seconds
FROM event_timeliness t
JOIN scoped_events USING (id)
