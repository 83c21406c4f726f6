-- Each schedule once, with what happened to it over all its members.
-- uses: schedule_pairs
SELECT schedule_kind, schedule_id, scope, status, search_type, termination_code, created_at, terminated_at, span_end,
       min(session_created_at) FILTER (punctuality = 'in_scope' AND session_status = 'COMPLETED') AS succeeded_at,
       bool_or(punctuality = 'late') AS scraped_after_end
FROM schedule_pairs
GROUP BY ALL
