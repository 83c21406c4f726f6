-- uses: schedule_outcomes
WITH waits AS (
    SELECT scope, date_sub('hour', created_at, ifnull(succeeded_at, span_end)) AS wait_hours, succeeded_at
    FROM schedule_outcomes
    WHERE scope IS NOT NULL AND created_at <= span_end
),
steps AS (
    SELECT scope, wait_hours,
           (SELECT count(*) FROM waits o WHERE o.scope = w.scope AND o.wait_hours >= w.wait_hours) AS at_risk_count,
           count(succeeded_at) AS success_count, count(*) - count(succeeded_at) AS censored_count
    FROM waits w
    GROUP BY scope, wait_hours
)
SELECT *, product(1 - success_count / at_risk_count) OVER (PARTITION BY scope ORDER BY wait_hours) AS still_waiting
FROM steps
