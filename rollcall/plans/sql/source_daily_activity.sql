WITH ev AS (
  SELECT DISTINCT e.id, e.session_id, e.student_id, e.scanned_at, s.source
  FROM attendance_event e JOIN attendance_session s ON s.id = e.session_id
  WHERE e.scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00'
)
SELECT source, CAST(scanned_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(DISTINCT student_id) AS students, count(DISTINCT session_id) AS sessions
FROM ev GROUP BY 1, 2
