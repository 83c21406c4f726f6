-- uses: search_engine_facts
SELECT schedule_kind, schedule_id, transaction_id, next_refresh_at,
       first_session_after_next_refresh_created_at, delay
FROM search_engine_facts
WHERE is_refresh_pending IS NOT FALSE
