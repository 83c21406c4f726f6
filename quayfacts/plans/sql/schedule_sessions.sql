-- uses: schedule_pairs
SELECT schedule_kind, schedule_id, transaction_id, target_type, target_id, context, session_id,
       session_created_at, session_status, punctuality, session_after_next_refresh_created_at
FROM schedule_pairs
