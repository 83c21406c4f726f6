-- Event timeliness over the newest version of each session.
-- uses: current_sessions as scraping_sessions, event_timeliness
SELECT * FROM event_timeliness
