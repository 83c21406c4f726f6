-- Each table gets one extra row of nulls, so that an empty one still names its columns.
-- uses: source_events
SELECT table_name, column_name, count(*) - 1 AS row_count, count(*) - count(cell) - 1 AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM (
    SELECT 'scraping_sessions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM scraping_sessions UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipment_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipment_transactions UNION ALL BY NAME SELECT NULL AS shipment_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'container_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_events UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaction_schedules', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_schedules UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipment_schedules', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipment_schedules UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
