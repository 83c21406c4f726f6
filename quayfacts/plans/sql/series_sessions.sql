-- The sessions whose series is fully known, with a number for the series.
-- uses: distinct_sessions
SELECT *, dense_rank() OVER (ORDER BY entity_type, entity_id, target_type, target_id, context) AS series
FROM distinct_sessions
WHERE entity_id IS NOT NULL AND target_id IS NOT NULL AND context IS NOT NULL
