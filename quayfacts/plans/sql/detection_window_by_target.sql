-- uses: event_windows
SELECT scope, target_id, count(*) AS event_count, count(origin_session_id) AS with_origin_count,
       count(window_seconds) AS window_count, avg(window_seconds) AS window_mean,
       quantile_cont(window_seconds, 0.5) AS window_p50, quantile_cont(window_seconds, 0.9) AS window_p90,
       quantile_cont(window_seconds, 0.99) AS window_p99,
       quantile_cont(lag_seconds, 0.5) AS lag_p50, quantile_cont(lag_seconds, 0.9) AS lag_p90
FROM event_windows
WHERE scope IS NOT NULL AND target_id IS NOT NULL
GROUP BY ALL
