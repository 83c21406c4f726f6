-- uses: event_windows
SELECT event_month, count(*) AS event_count,
       count(origin_session_id) AS with_origin_count, count(previous_session_id) AS with_previous_count,
       count(*) FILTER (origin_session_created_at < event_month OR previous_session_created_at < event_month)
           AS cross_month_count
FROM event_windows
GROUP BY event_month
