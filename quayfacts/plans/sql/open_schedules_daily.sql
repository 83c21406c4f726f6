-- uses: stacked_schedules
SELECT scope, target_id, day, count(*) AS open_count,
       count(*) FILTER (created_at::DATE = day) AS started_count,
       count(*) FILTER (terminated_at::DATE = day) AS ended_count
FROM (
    SELECT *, unnest(generate_series(created_at::DATE, span_end::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM stacked_schedules
    WHERE created_at <= span_end
)
GROUP BY scope, target_id, day
