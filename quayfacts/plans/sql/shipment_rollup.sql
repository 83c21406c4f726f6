-- uses: distinct_sessions, event_windows, search_engine_facts
WITH members(shipment_id, member) AS (
    SELECT DISTINCT shipment_id, containertransaction_id FROM shipment_transactions
),
figures AS (
    SELECT shipment_id,
           (SELECT count(*) FROM distinct_sessions WHERE entity_type = 'shipment' AND entity_id = shipment_id) AS own,
           (SELECT count(*) FROM distinct_sessions WHERE entity_type = 'transaction' AND entity_id = member) AS scrapes,
           (SELECT count(*) FROM event_windows WHERE transaction_id = member) AS found,
           (SELECT max(window_seconds) FROM event_windows WHERE transaction_id = member) AS widest,
           (SELECT max(delay) FROM search_engine_facts WHERE transaction_id = member) AS longest
    FROM members
)
SELECT shipment_id, count(*) AS member_count, max(own) AS shipment_session_count,
       sum(scrapes)::BIGINT AS member_session_count, sum(found)::BIGINT AS event_count,
       count(*) FILTER (found > 0) AS members_with_events,
       max(widest) AS max_window_seconds, max(longest) AS max_delay
FROM figures
GROUP BY ALL
