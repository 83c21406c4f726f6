-- Every row, as text, of the fact tables that do not depend on the day.
-- uses: session_stats, resolved_sessions, event_timeliness, search_engine_facts
SELECT 'session_stats' AS fact_table, t::VARCHAR AS content FROM session_stats t
UNION ALL SELECT 'resolved_sessions', t::VARCHAR FROM resolved_sessions t
UNION ALL SELECT 'event_timeliness', t::VARCHAR FROM event_timeliness t
UNION ALL SELECT 'search_engine_facts', t::VARCHAR FROM search_engine_facts t
