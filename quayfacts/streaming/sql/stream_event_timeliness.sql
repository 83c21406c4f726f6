-- uses: event_timeliness
SELECT * FROM event_timeliness
