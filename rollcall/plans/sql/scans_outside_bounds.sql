WITH ev AS (
  SELECT DISTINCT e.id, e.session_id, e.student_id, e.scanned_at, s.started_at, s.finished_at
  FROM attendance_event e JOIN attendance_session s ON s.id = e.session_id
  WHERE e.scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00'
), flagged AS (
  SELECT *, scanned_at < started_at AS early,
         finished_at IS NOT NULL AND scanned_at > finished_at AS late
  FROM ev
)
SELECT id AS event_id, session_id, student_id, scanned_at, started_at, finished_at,
       CASE WHEN early THEN 'before' ELSE 'after' END AS side,
       least(CASE WHEN early THEN epoch_us(started_at) - epoch_us(scanned_at) END,
             CASE WHEN late THEN epoch_us(scanned_at) - epoch_us(finished_at) END) / 60000000.0
         AS minutes_outside
FROM flagged
WHERE early OR late
