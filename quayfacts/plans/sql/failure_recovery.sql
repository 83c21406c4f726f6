-- A streak and the session that ends it have the same number of finished sessions before them.
-- uses: series_sessions
WITH numbered AS (
    SELECT *, sum(finished::INT) OVER (PARTITION BY series ORDER BY created_at, id) - finished::INT AS streak
    FROM series_sessions
    WHERE failed OR finished
)
SELECT entity_type, entity_id, target_type, target_id, context,
       first(id ORDER BY created_at, id) AS first_session_id, min(created_at) AS started_at,
       count(*) FILTER (failed) AS failed_count, min(id) FILTER (finished) AS recovery_session_id,
       date_sub('second', min(created_at), min(created_at) FILTER (finished)) AS recovery_seconds
FROM numbered
GROUP BY entity_type, entity_id, target_type, target_id, context, streak
HAVING failed_count > 0
