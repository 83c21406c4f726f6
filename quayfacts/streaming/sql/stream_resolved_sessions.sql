-- uses: resolved_sessions
SELECT DISTINCT * FROM resolved_sessions
