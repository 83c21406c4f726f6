-- uses: source_events, event_nth_runs
SELECT e.*,
       latest.session_id AS origin_session_id, latest.session_created_at AS origin_session_created_at,
       older.session_id AS previous_session_id, older.session_created_at AS previous_session_created_at
FROM source_events e
LEFT JOIN (FROM event_nth_runs WHERE run_rank = 1 AND succeeded) latest ON latest.event_id = e.id
LEFT JOIN (FROM event_nth_runs WHERE run_rank = 2) older ON older.event_id = e.id
