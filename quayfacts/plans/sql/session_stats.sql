-- uses: distinct_sessions
SELECT entity_id, entity_type, target_id, target_type, context,
       count(*) AS scraping_session_count,
       count(*) FILTER (successful) AS successful_scraping_session_count,
       min(created_at) AS first_session_on,
       min(created_at) FILTER (successful) AS first_successful_session_on,
       max(created_at) AS last_session_on,
       max(created_at) FILTER (successful) AS last_successful_session_on
FROM distinct_sessions
GROUP BY ALL
