-- uses: event_timeliness, events_facts, recent_events
SELECT id AS event_id,
       t.origin_session_id AS timeliness_origin_id, t.previous_session_id AS timeliness_previous_id,
       f.origin_session_id AS facts_origin_id, f.previous_session_id AS facts_previous_id,
       t.origin_session_id IS DISTINCT FROM f.origin_session_id AS origin_differs
FROM recent_events
JOIN event_timeliness t USING (id)
JOIN events_facts f USING (id)
WHERE origin_differs OR t.previous_session_id IS DISTINCT FROM f.previous_session_id
