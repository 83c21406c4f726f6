-- uses: event_windows
WITH monthly AS (
    SELECT scope, event_month, count(*) AS event_count, count(window_seconds) AS window_count,
           count(*) FILTER (window_seconds <= 86400) AS timely_count,
           timely_count / nullif(window_count, 0) AS timely_share
    FROM event_windows
    WHERE scope IS NOT NULL
    GROUP BY scope, event_month
)
SELECT m.*, earlier.timely_share AS previous_month_share
FROM monthly m
LEFT JOIN monthly earlier ON earlier.scope = m.scope AND earlier.event_month + INTERVAL 1 MONTH = m.event_month
