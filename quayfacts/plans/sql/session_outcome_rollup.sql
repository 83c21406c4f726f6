-- uses: distinct_sessions, resolved_sessions
SELECT CASE grouping(context, target_id) WHEN 0 THEN 'target' WHEN 1 THEN 'context' ELSE 'total' END AS level,
       context, target_type, target_id, count(DISTINCT id) AS session_count,
       count(DISTINCT id) FILTER (successful) AS successful_count,
       count(DISTINCT id) FILTER (no_data) AS no_data_count,
       count(DISTINCT id) FILTER (failed) AS failed_count,
       count(DISTINCT transaction_id) AS transaction_count
FROM distinct_sessions
JOIN (SELECT id, transaction_id FROM resolved_sessions) USING (id)
GROUP BY GROUPING SETS ((context, target_type, target_id), (context), ())
