-- uses: source_events, event_boundaries
SELECT * EXCLUDE (event_id) FROM source_events LEFT JOIN event_boundaries ON event_id = id
