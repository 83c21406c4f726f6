-- uses: schedule_exports, schedule_history
WITH days AS (
    SELECT _export_timestamp::DATE AS export_day, max(_export_timestamp) AS as_of FROM schedule_exports GROUP BY ALL
), states AS (
    SELECT *,
           next_refresh_at IS NOT NULL AND ifnull(next_refresh_at > last_refresh_at, true) AND status != 'terminated' AS pending,
           (pending AND next_refresh_at <= as_of) IS TRUE AS overdue
    FROM days JOIN schedule_history ON valid_from <= as_of AND ifnull(as_of < valid_to, true)
), compared AS (
    SELECT *, lag(overdue, 1, false) OVER (PARTITION BY schedule_kind, schedule_id ORDER BY export_day) AS was_overdue,
           if(overdue, date_sub('second', next_refresh_at, as_of), NULL) AS waited
    FROM states
)
SELECT export_day, schedule_kind, as_of, count(*) AS schedule_count,
       count(*) FILTER (pending) AS pending_count, count(*) FILTER (pending IS NULL) AS undecided_count,
       count(*) FILTER (overdue) AS overdue_count, count(*) FILTER (overdue AND NOT was_overdue) AS newly_overdue_count,
       count(*) FILTER (was_overdue AND NOT overdue) AS cleared_count,
       avg(waited) AS mean_overdue_seconds, max(waited) AS max_overdue_seconds
FROM compared
GROUP BY ALL
