-- The newest version of each session.
SELECT * EXCLUDE (is_update)
FROM (SELECT *, false AS is_update FROM scraping_sessions UNION ALL BY NAME SELECT *, true AS is_update FROM session_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _export_timestamp DESC, is_update DESC) = 1
