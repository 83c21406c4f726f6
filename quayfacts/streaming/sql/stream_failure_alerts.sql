-- uses: series_sessions
SELECT entity_type, entity_id, target_type, target_id, context, count(*) AS failed_count,
       min(created_at) AS first_failed_at, max(created_at) AS last_failed_at
FROM (
    SELECT * FROM series_sessions
    QUALIFY failed AND NOT bool_or(finished) OVER (PARTITION BY series ORDER BY created_at DESC, id DESC)
)
GROUP BY ALL
HAVING count(*) >= 3
