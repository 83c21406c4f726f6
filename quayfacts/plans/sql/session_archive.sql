-- uses: recent_events, event_boundaries, event_nth_runs, schedule_pairs
SELECT DISTINCT id AS session_id, created_at,
       CASE WHEN created_at >= TIMESTAMP '2024-01-15' THEN 'recent'
            WHEN id IN (
                SELECT unnest([origin_session_id, previous_session_id])
                FROM event_boundaries JOIN recent_events e ON e.id = event_id
                UNION ALL SELECT session_id FROM event_nth_runs
            ) THEN 'kept_for_event'
            WHEN id IN (
                SELECT session_id FROM schedule_pairs WHERE ifnull(terminated_at >= TIMESTAMP '2024-01-15', true)
            ) THEN 'kept_for_schedule'
            ELSE 'archived'
       END AS placement
FROM scraping_sessions
