-- uses: schedule_counts_with_state
SELECT DISTINCT * EXCLUDE (state_kind) FROM schedule_counts_with_state WHERE schedule_kind = state_kind
