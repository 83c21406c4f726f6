-- uses: old_fact_rows, new_fact_rows
WITH tallies AS (
    SELECT fact_table, content, sum(was) AS was, sum(now) AS now
    FROM (
        SELECT *, 1 AS was, 0 AS now FROM old_fact_rows
        UNION ALL SELECT *, 0, 1 FROM new_fact_rows
        UNION ALL SELECT unnest(['session_stats', 'resolved_sessions', 'event_timeliness', 'events_facts',
                                 'search_engine_facts']), NULL, 0, 0
    )
    GROUP BY fact_table, content
)
SELECT fact_table, sum(was)::BIGINT AS old_row_count, sum(now)::BIGINT AS new_row_count,
       sum(greatest(now - was, 0))::BIGINT AS added_row_count, sum(greatest(was - now, 0))::BIGINT AS removed_row_count
FROM tallies
GROUP BY fact_table
