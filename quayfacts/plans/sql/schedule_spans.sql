-- Each schedule once per container, if it has a container, a scope and a span that runs forward.
-- uses: member_schedules
SELECT DISTINCT transaction_id, scope, target_id, schedule_kind, schedule_id, created_at, span_end
FROM member_schedules
WHERE transaction_id IS NOT NULL AND scope IS NOT NULL AND created_at <= span_end
