-- uses: schedule_counts_with_state
SELECT * EXCLUDE (schedule_kind, state_kind) FROM schedule_counts_with_state WHERE schedule_kind IS NULL
