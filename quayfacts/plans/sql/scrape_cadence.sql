-- uses: series_sessions
SELECT target_type, target_id, context, count(DISTINCT series) AS series_count, count(*) AS gap_count,
       avg(gap) AS gap_mean, quantile_cont(gap, 0.5) AS gap_p50, quantile_cont(gap, 0.9) AS gap_p90,
       max(gap) AS gap_max
FROM (
    SELECT *, date_sub('second', lag(created_at) OVER (PARTITION BY series ORDER BY created_at, id), created_at) AS gap
    FROM series_sessions
)
WHERE gap IS NOT NULL
GROUP BY ALL
