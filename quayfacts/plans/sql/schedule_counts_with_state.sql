-- The counts beside the state of every schedule row with their id, and the delay by that state.
-- uses: schedule_counts, member_schedules
SELECT c.* EXCLUDE (schedule_kind),
       is_refresh_pending, last_refresh_at, next_refresh_at, status, _export_timestamp,
       if(is_refresh_pending IS FALSE, NULL, date_sub('second', next_refresh_at, ifnull(
           first_session_after_next_refresh_created_at,
           if(_export_timestamp < next_refresh_at, NULL, _export_timestamp)
       ))) AS delay,
       c.schedule_kind, m.schedule_kind AS state_kind
FROM schedule_counts c
JOIN member_schedules m USING (schedule_id)
