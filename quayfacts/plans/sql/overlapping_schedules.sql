-- uses: schedule_spans
SELECT transaction_id, scope, target_id,
       a.schedule_kind AS first_kind, a.schedule_id AS first_id,
       b.schedule_kind AS second_kind, b.schedule_id AS second_id,
       greatest(a.created_at, b.created_at) AS overlap_start, least(a.span_end, b.span_end) AS overlap_end,
       date_sub('second', overlap_start, overlap_end) AS overlap_seconds
FROM schedule_spans a
JOIN schedule_spans b USING (transaction_id, scope, target_id)
WHERE (a.created_at, a.schedule_kind, a.schedule_id) < (b.created_at, b.schedule_kind, b.schedule_id)
  AND overlap_start < overlap_end
