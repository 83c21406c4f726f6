-- uses: schedule_exports
WITH starts AS (
    SELECT *, (status, terminated_at, termination_code, next_refresh_at, last_refresh_at) AS state
    FROM schedule_exports
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY schedule_kind, id ORDER BY _export_timestamp)
)
SELECT schedule_kind, id AS schedule_id, (row_number() OVER versions)::INT AS version_number,
       status, terminated_at, termination_code, next_refresh_at, last_refresh_at,
       _export_timestamp AS valid_from, lead(_export_timestamp) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY schedule_kind, id ORDER BY _export_timestamp)
