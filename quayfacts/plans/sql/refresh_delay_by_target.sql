-- uses: search_engine_facts
SELECT upper(target_type) AS scope, target_id, count(*) AS row_count,
       count(*) FILTER (is_refresh_pending) AS pending_count,
       count(delay) FILTER (first_session_after_next_refresh_created_at IS NOT NULL) AS served_count,
       count(delay) FILTER (first_session_after_next_refresh_created_at IS NULL) AS waiting_count,
       quantile_cont(delay, 0.5) AS delay_p50, quantile_cont(delay, 0.95) AS delay_p95,
       max(delay) AS delay_max, avg(refresh_rate) AS mean_refresh_rate
FROM search_engine_facts
GROUP BY ALL
