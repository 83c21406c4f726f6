-- uses: current_sessions
WITH changed AS (
    SELECT * EXCLUDE (_export_timestamp) FROM current_sessions
    EXCEPT SELECT * EXCLUDE (_export_timestamp) FROM scraping_sessions
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM scraping_sessions) THEN 'inserted'
               WHEN id IN (SELECT id FROM changed) THEN 'updated'
               ELSE 'unchanged'
          END AS merge_action
FROM current_sessions
