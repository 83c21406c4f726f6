-- uses: schedule_counts
SELECT * FROM schedule_counts WHERE schedule_kind IS NOT NULL
