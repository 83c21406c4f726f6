-- uses: scoped_events, event_sessions
WITH priors AS (
    SELECT e.id AS event_id, max(other.created_at) FILTER (other.created_at < e.created_at) AS prior_event_at
    FROM scoped_events e
    JOIN scoped_events other USING (transaction_id, target_id, scope)
    GROUP BY e.id
),
spent AS (
    SELECT DISTINCT event_id, session_id, status
    FROM priors
    JOIN event_sessions USING (event_id)
    WHERE session_at <= event_at AND (prior_event_at IS NULL OR session_at > prior_event_at)
)
SELECT event_id, prior_event_at, count(session_id) AS session_count,
       count(*) FILTER (status = 'COMPLETED') AS successful_count,
       count(*) FILTER (status = 'NO_DATA_FOUND') AS no_data_count,
       count(*) FILTER (status IN ('FAILED', 'ABORTED')) AS failed_count
FROM priors
LEFT JOIN spent USING (event_id)
GROUP BY ALL
