-- uses: stacked_schedules
SELECT schedule_kind, schedule_id, status, next_refresh_at, last_refresh_at, is_refresh_pending
FROM stacked_schedules
