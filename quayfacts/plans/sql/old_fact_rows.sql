-- uses: each_session_once as scraping_sessions, undated_fact_rows, events_facts
SELECT * FROM undated_fact_rows UNION ALL SELECT 'events_facts', t::VARCHAR FROM events_facts t
