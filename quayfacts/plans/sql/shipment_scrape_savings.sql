-- uses: distinct_sessions
WITH runs AS (
    SELECT entity_type, entity_id, target_type, target_id, context, date_trunc('hour', created_at) AS hour_start
    FROM distinct_sessions
    WHERE finished AND context IS NOT NULL AND target_id IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS member_count FROM (SELECT DISTINCT * FROM shipment_transactions)
), of_members AS (
    SELECT shipment_id, target_type, target_id, context, hour_start, member_count,
           count(DISTINCT entity_id) AS scraped_member_count, count(*) AS member_session_count
    FROM runs JOIN members ON entity_type = 'transaction' AND entity_id = containertransaction_id
    GROUP BY ALL
), of_shipments AS (
    SELECT entity_id AS shipment_id, target_type, target_id, context, hour_start, count(*) AS own_count
    FROM runs
    WHERE entity_type = 'shipment'
    GROUP BY ALL
)
SELECT of_members.*, ifnull(own_count, 0) AS shipment_session_count,
       if(own_count IS NULL, member_session_count - 1, member_session_count) AS saved_count
FROM of_members
LEFT JOIN of_shipments USING (shipment_id, target_type, target_id, context, hour_start)
WHERE scraped_member_count >= 2
