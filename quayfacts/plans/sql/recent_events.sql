-- uses: scoped_events
SELECT * EXCLUDE (is_recent) FROM scoped_events WHERE is_recent
