WITH ev AS (
  SELECT DISTINCT e.id, e.scanned_at, s.source, s.started_at, s.finished_at
  FROM attendance_event e JOIN attendance_session s ON s.id = e.session_id
), counts AS (
  SELECT source, count(*) AS events,
         count(*) FILTER (WHERE scanned_at = TIMESTAMPTZ '0001-01-01 00:00:00+00') AS zero_time,
         count(*) FILTER (WHERE scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00' AND scanned_at < started_at) AS before_start,
         count(*) FILTER (WHERE scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00' AND finished_at IS NOT NULL
                                AND scanned_at > finished_at) AS after_end
  FROM ev GROUP BY source
)
SELECT source, events, zero_time, before_start, after_end,
       (zero_time + before_start + after_end) / events AS bad_share
FROM counts
