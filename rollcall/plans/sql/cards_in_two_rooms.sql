WITH scans AS (
  SELECT DISTINCT e.id, e.student_id, s.room, e.scanned_at
  FROM attendance_event e JOIN attendance_session s ON s.id = e.session_id
  WHERE e.scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00'
), ordered AS (
  SELECT *, lag(id) OVER w AS previous_event_id, lag(room) OVER w AS previous_room,
         lag(scanned_at) OVER w AS previous_scanned_at
  FROM scans WINDOW w AS (PARTITION BY student_id ORDER BY scanned_at, id)
)
SELECT id AS event_id, student_id, room, scanned_at, previous_event_id, previous_room, previous_scanned_at,
       (epoch_us(scanned_at) - epoch_us(previous_scanned_at)) / 1e6 AS seconds_apart
FROM ordered
WHERE previous_room <> room AND epoch_us(scanned_at) - epoch_us(previous_scanned_at) < 60000000
