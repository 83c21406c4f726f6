-- uses: source_sessions
SELECT * FROM source_sessions WHERE status IN ('COMPLETED', 'NO_DATA_FOUND')
