"""Models of scrape outcomes, load and refresh intervals, built with Spark ML and aggregates."""
