-- uses: resolved_sessions
SELECT *,
       if(status = 'COMPLETED', created_at, NULL) AS origin_candidate_created_at,
       created_at AS previous_candidate_created_at
FROM resolved_sessions
WHERE status IN ('COMPLETED', 'NO_DATA_FOUND')
