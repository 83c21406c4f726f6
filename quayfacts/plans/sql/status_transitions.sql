-- uses: series_sessions
SELECT target_type, target_id, context, from_status, status AS to_status, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY target_type, target_id, context, from_status) AS share
FROM (
    SELECT *, lag(status) OVER (PARTITION BY series ORDER BY created_at, id) AS from_status
    FROM series_sessions
    WHERE finished OR failed OR status = 'IN_PROGRESS'
)
WHERE from_status IS NOT NULL
GROUP BY target_type, target_id, context, from_status, status
