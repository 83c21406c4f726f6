-- uses: distinct_sessions
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY entity_type, entity_id ORDER BY created_at)
                           + INTERVAL 30 MINUTES AS opens
    FROM distinct_sessions
    WHERE entity_id IS NOT NULL
)
SELECT entity_type, entity_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
       count(*) AS session_count, count(*) FILTER (failed) AS failed_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_type, entity_id ORDER BY created_at) AS burst
    FROM marked
)
GROUP BY entity_type, entity_id, burst
