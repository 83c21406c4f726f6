-- uses: current_sessions as scraping_sessions, resolved_sessions
SELECT *, date_trunc('month', created_at)::DATE AS session_month FROM resolved_sessions
