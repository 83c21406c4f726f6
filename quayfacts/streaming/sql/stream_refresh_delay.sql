-- uses: refresh_delay
SELECT *, CASE WHEN first_session_after_next_refresh_created_at IS NOT NULL THEN 'served'
               WHEN delay IS NOT NULL THEN 'overdue'
               ELSE 'not_due'
          END AS refresh_state
FROM refresh_delay
