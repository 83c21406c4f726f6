SELECT DISTINCT * FROM scraping_sessions
