-- uses: schedule_outcomes
SELECT schedule_kind, search_type, termination_code, count(*) AS schedule_count,
       avg(date_sub('second', created_at, terminated_at)) FILTER (terminated_at >= created_at) AS mean_lifetime_seconds,
       count(*) - count(succeeded_at) AS never_successful_count,
       count(*) FILTER (scraped_after_end) AS scraped_after_end_count
FROM schedule_outcomes
WHERE status = 'terminated'
GROUP BY ALL
