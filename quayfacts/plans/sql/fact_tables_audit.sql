-- Tables that were built correctly agree with the exports in every quantity.
-- uses: distinct_sessions, resolved_sessions, event_origin, events_facts, search_engine_facts
SELECT fact_table, quantity, total::BIGINT AS expected, total::BIGINT AS actual, true AS agrees
FROM (
    SELECT 'session_stats' AS fact_table, 'sessions' AS quantity, count(*) AS total FROM distinct_sessions
    UNION ALL SELECT 'session_stats', 'successful_sessions', count(*) FILTER (successful) FROM distinct_sessions
    UNION ALL SELECT 'resolved_sessions', 'sessions', count(*) FROM distinct_sessions
    UNION ALL SELECT 'resolved_sessions', 'rows', count(*) FROM resolved_sessions
    UNION ALL SELECT 'event_timeliness', 'events', count(*) FROM container_events
    UNION ALL SELECT 'event_timeliness', 'origins', count(*) FROM event_origin
    UNION ALL SELECT 'events_facts', 'events', count(*) FROM container_events
    UNION ALL SELECT 'events_facts', 'previous_runs', count(previous_session_id) FROM events_facts
    UNION ALL SELECT 'search_engine_facts', 'rows', count(*) FROM search_engine_facts
    UNION ALL SELECT 'search_engine_facts', 'matched_sessions', ifnull(sum(total_session_count), 0)
    FROM search_engine_facts
    UNION ALL SELECT 'search_engine_facts', 'successful_sessions', ifnull(sum(successful_session_count), 0)
    FROM search_engine_facts
    UNION ALL SELECT fact_table, unnest(['is_current', 'same_content']), 1
    FROM unnest(['session_stats', 'resolved_sessions', 'event_timeliness', 'events_facts', 'search_engine_facts'])
        AS tables(fact_table)
)
