-- Walks through each series in order, remembering its last kept success.
-- uses: series_sessions, event_origin
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY created_at, id) AS place,
           (SELECT count(*) FROM event_origin WHERE origin_session_id = id) AS events
    FROM series_sessions
), walk AS (
    SELECT series, unnest([1, 6, 24]) AS pause_hours, 0::BIGINT AS place, NULL::BOOLEAN AS skipped,
           NULL::TIMESTAMP AS paused_until
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT n.series, pause_hours, n.place, (created_at < paused_until) IS TRUE AS is_skipped,
           if(successful AND NOT is_skipped, created_at + to_hours(pause_hours), paused_until)
    FROM walk JOIN numbered n ON n.series = walk.series AND n.place = walk.place + 1
), replayed AS (
    SELECT *, min(created_at) FILTER (successful AND NOT skipped)
                  OVER (PARTITION BY series, pause_hours ORDER BY place DESC) AS next_at
    FROM walk JOIN numbered USING (series, place)
)
SELECT pause_hours, target_type, target_id, context,
       count(*) AS session_count, count(*) FILTER (skipped) AS skipped_count, sum(events)::BIGINT AS event_count,
       sum(if(skipped AND next_at IS NOT NULL, events, 0))::BIGINT AS delayed_count,
       sum(if(skipped AND next_at IS NULL, events, 0))::BIGINT AS missed_count,
       ifnull(sum(events * date_sub('second', created_at, next_at)) FILTER (skipped), 0)::BIGINT AS added_delay_seconds
FROM replayed
GROUP BY ALL
