-- uses: target_outages, event_windows
SELECT o.target_type, o.target_id, outage_start, outage_end,
       count(e.id) AS event_count, avg(window_seconds) AS mean_window_seconds
FROM target_outages o
LEFT JOIN event_windows e
       ON e.target_id = o.target_id
      AND if(e.source = 'shipping line', 'shipping_line', 'terminal') = o.target_type
      AND e.previous_session_created_at < outage_end
      AND e.origin_session_created_at >= outage_start
GROUP BY ALL
