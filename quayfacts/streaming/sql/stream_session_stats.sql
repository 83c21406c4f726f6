-- uses: session_stats
SELECT * FROM session_stats
