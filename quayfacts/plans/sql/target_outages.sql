-- uses: target_hours, distinct_sessions, resolved_sessions
WITH bad_hours AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY target_type, target_id ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM target_hours
    WHERE is_down
),
outages AS (
    SELECT target_type, target_id, outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end
    FROM (
        SELECT *, max(if(opens, hour_start, NULL)) OVER (PARTITION BY target_type, target_id ORDER BY hour_start)
                  AS outage_start
        FROM bad_hours
    )
    GROUP BY ALL
)
SELECT target_type, target_id, outage_start, outage_end, count(DISTINCT id) AS session_count,
       count(DISTINCT id) FILTER (failed) AS failed_count,
       count(DISTINCT transaction_id) FILTER (failed) AS transaction_count
FROM outages
JOIN distinct_sessions USING (target_type, target_id)
JOIN (SELECT id, transaction_id FROM resolved_sessions) USING (id)
WHERE created_at >= outage_start AND created_at < outage_end
GROUP BY ALL
