-- uses: scoped_events, event_sessions, event_origin
SELECT id AS event_id, scope, target_id,
       CASE WHEN scope IS NULL THEN 'unmapped_source'
            WHEN transaction_id IS NULL THEN 'no_transaction'
            WHEN target_id IS NULL THEN 'no_target'
            WHEN id NOT IN (SELECT p.event_id FROM event_sessions p) THEN 'never_scraped'
            WHEN id NOT IN (SELECT p.event_id FROM event_sessions p WHERE session_at <= event_at) THEN 'scraped_later'
            ELSE 'no_success'
       END AS reason
FROM scoped_events
WHERE id NOT IN (SELECT o.event_id FROM event_origin o)
