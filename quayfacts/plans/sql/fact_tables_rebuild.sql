-- uses: session_stats, resolved_sessions, event_timeliness, events_facts, search_engine_facts
SELECT 'session_stats' AS fact_table, count(*) AS row_count,
       count(*) FILTER (successful_scraping_session_count > 0) AS linked_row_count
FROM session_stats
UNION ALL SELECT 'resolved_sessions', count(*), count(transaction_id) FROM resolved_sessions
UNION ALL SELECT 'event_timeliness', count(*), count(origin_session_id) FROM event_timeliness
UNION ALL SELECT 'events_facts', count(*), count(origin_session_id) FROM events_facts
UNION ALL SELECT 'search_engine_facts', count(*), count(*) FILTER (total_session_count > 0)
FROM search_engine_facts
