-- uses: search_engine_facts
SELECT scope, target_id,
       row_number() OVER (queue ORDER BY delay DESC, schedule_kind, schedule_id, transaction_id)::INT AS queue_rank,
       schedule_kind, schedule_id, transaction_id, next_refresh_at, delay, count(*) OVER queue AS overdue_count
FROM (SELECT *, upper(target_type) AS scope FROM search_engine_facts)
WHERE is_refresh_pending AND first_session_after_next_refresh_created_at IS NULL AND delay IS NOT NULL
  AND transaction_id IS NOT NULL AND scope IS NOT NULL AND target_id IS NOT NULL
WINDOW queue AS (PARTITION BY scope, target_id)
QUALIFY queue_rank <= 20
