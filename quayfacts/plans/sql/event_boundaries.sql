-- uses: event_origin, event_previous
SELECT * FROM event_origin FULL JOIN event_previous USING (event_id)
