-- The older rule two weeks on: the events of those weeks a year ago are no longer matched.
-- uses: source_events, events_facts
SELECT e.*, origin_session_id, origin_session_created_at, previous_session_id, previous_session_created_at
FROM source_events e
LEFT JOIN events_facts f ON f.id = e.id AND e.created_at >= TIMESTAMP '2024-01-29'
