WITH RECURSIVE reached(shipment_id, other) AS (
    SELECT shipment_id, shipment_id FROM shipment_transactions
    UNION
    SELECT r.shipment_id, b.shipment_id
    FROM reached r
    JOIN shipment_transactions a ON a.shipment_id = r.other
    JOIN shipment_transactions b USING (containertransaction_id)
)
SELECT r.shipment_id, min(other) AS group_id, count(DISTINCT other) AS group_shipment_count,
       count(DISTINCT containertransaction_id) AS group_transaction_count
FROM reached r
JOIN shipment_transactions b ON b.shipment_id = r.other
GROUP BY ALL
