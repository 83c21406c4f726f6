WITH versions AS (
    SELECT *, (created_at, context, status, terminal_id, shipping_line_id, transaction_id, shipment_id) AS content
    FROM (SELECT *, false AS is_update FROM scraping_sessions UNION SELECT *, true FROM session_updates)
),
effects AS (
    SELECT _export_timestamp::DATE AS export_day, is_update,
           date_sub('second', created_at, _export_timestamp) AS age,
           CASE WHEN _export_timestamp < max(_export_timestamp) FILTER (NOT is_update) OVER (PARTITION BY id)
                THEN 'outdated'
                WHEN row_number() OVER exports = 1 THEN 'inserted'
                WHEN content IS DISTINCT FROM lag(content) OVER exports THEN 'corrected'
                ELSE 'unchanged'
           END AS effect
    FROM versions
    WINDOW exports AS (PARTITION BY id ORDER BY _export_timestamp, is_update)
)
SELECT export_day,
       count(*) FILTER (effect = 'inserted') AS inserted_count,
       count(*) FILTER (effect = 'corrected') AS corrected_count,
       count(*) FILTER (effect = 'unchanged') AS unchanged_count,
       count(*) FILTER (effect = 'outdated') AS outdated_count,
       quantile_cont(age, 0.5) FILTER (effect IN ('inserted', 'corrected')) AS age_seconds_p50,
       quantile_cont(age, 0.99) FILTER (effect IN ('inserted', 'corrected')) AS age_seconds_p99,
       max(age) FILTER (effect IN ('inserted', 'corrected')) AS age_seconds_max
FROM effects
WHERE is_update
GROUP BY export_day
