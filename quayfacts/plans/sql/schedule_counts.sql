-- Session counts per schedule and transaction, and again under a null kind for both kinds together.
-- uses: schedule_pairs
SELECT transaction_id, schedule_id, target_type, target_id, context,
       count(DISTINCT session_id) AS total_session_count,
       count(DISTINCT session_id) FILTER (punctuality = 'in_scope') AS in_scope_session_count,
       count(DISTINCT session_id) FILTER (punctuality = 'late') AS late_session_count,
       count(DISTINCT session_id) FILTER (punctuality = 'early') AS early_session_count,
       max(session_created_at) FILTER (punctuality = 'in_scope') AS _last_in_scope_session_created_at,
       min(session_created_at) FILTER (punctuality = 'in_scope') AS _first_in_scope_session_created_at,
       min(session_after_next_refresh_created_at) AS first_session_after_next_refresh_created_at,
       date_sub('second', _first_in_scope_session_created_at, _last_in_scope_session_created_at) AS _interval,
       in_scope_session_count / nullif(_interval, 0) AS refresh_rate,
       count(DISTINCT session_id) FILTER (session_status = 'COMPLETED') AS successful_session_count,
       count(DISTINCT session_id) FILTER (session_status = 'NO_DATA_FOUND') AS no_data_session_count,
       count(DISTINCT session_id) FILTER (session_status IN ('FAILED', 'ABORTED')) AS failed_session_count,
       count(DISTINCT session_id) FILTER (session_status = 'IN_PROGRESS') AS in_progress_session_count,
       schedule_kind
FROM schedule_pairs
GROUP BY transaction_id, schedule_id, target_type, target_id, context, ROLLUP (schedule_kind)
