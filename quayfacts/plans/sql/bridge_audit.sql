WITH scraped AS (SELECT shipment_id FROM scraping_sessions WHERE transaction_id IS NULL),
shipments(id) AS (
    FROM scraped
    UNION SELECT shipment_id FROM shipment_transactions
    UNION SELECT shipment_id FROM shipment_schedules
),
shared AS (
    SELECT * FROM (SELECT DISTINCT * FROM shipment_transactions)
    QUALIFY count(*) OVER (PARTITION BY containertransaction_id) > 1
),
counts AS (
    SELECT id AS shipment_id,
           (SELECT count(*) FROM shipment_transactions b WHERE b.shipment_id = s.id) AS bridge_row_count,
           (SELECT count(DISTINCT containertransaction_id) FROM shipment_transactions b
            WHERE b.shipment_id = s.id) AS member_count,
           (SELECT count(*) FROM shared b WHERE b.shipment_id = s.id) AS shared_member_count,
           (SELECT count(*) FROM scraped b WHERE b.shipment_id = s.id) AS session_row_count,
           (SELECT count(*) FROM shipment_schedules b WHERE b.shipment_id = s.id) AS schedule_count
    FROM shipments s
    WHERE id IS NOT NULL
)
SELECT *, session_row_count * greatest(bridge_row_count, 1) AS expanded_row_count FROM counts
