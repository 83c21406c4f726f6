-- uses: event_timeliness
SELECT * REPLACE (if(previous_session_id IS NULL, NULL, id) AS previous_session_id)
FROM event_timeliness
