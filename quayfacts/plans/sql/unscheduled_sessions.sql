-- uses: distinct_sessions, schedule_sessions
SELECT s.id AS session_id, s.created_at, s.context, s.status,
       CASE count(DISTINCT punctuality) WHEN 0 THEN 'no_schedule' WHEN 1 THEN min(punctuality) ELSE 'between' END
           AS reason
FROM distinct_sessions s
LEFT JOIN schedule_sessions p ON p.session_id = s.id
GROUP BY s.id, s.created_at, s.context, s.status
HAVING count(*) FILTER (punctuality = 'in_scope') = 0
