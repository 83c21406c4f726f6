-- uses: resolved_sessions
SELECT transaction_id, s.id AS session_id, earlier.id AS earlier_session_id,
       date_sub('second', earlier.created_at, s.created_at) AS gap_seconds,
       s.derived_from_shipment IS NOT DISTINCT FROM earlier.derived_from_shipment AS same_route
FROM resolved_sessions s
JOIN resolved_sessions earlier USING (transaction_id, target_id, context)
WHERE earlier.status = 'COMPLETED' AND (earlier.created_at, earlier.id) < (s.created_at, s.id)
  AND earlier.created_at >= s.created_at - INTERVAL 15 MINUTES
QUALIFY row_number() OVER (PARTITION BY transaction_id, s.id ORDER BY earlier.created_at DESC, earlier.id DESC) = 1
