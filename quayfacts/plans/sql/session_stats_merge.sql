-- uses: current_sessions as scraping_sessions, session_stats
SELECT * FROM session_stats
