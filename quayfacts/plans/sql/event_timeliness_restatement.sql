-- uses: event_timeliness, restated_timeliness
SELECT id AS event_id,
       stated.origin_session_id AS old_origin_session_id, stated.previous_session_id AS old_previous_session_id,
       changed.origin_session_id, changed.origin_session_created_at,
       changed.previous_session_id, changed.previous_session_created_at
FROM (FROM restated_timeliness EXCEPT FROM event_timeliness) changed
JOIN event_timeliness stated USING (id)
