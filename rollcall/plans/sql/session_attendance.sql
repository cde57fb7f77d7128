WITH ev AS (SELECT DISTINCT id, session_id, student_id FROM attendance_event),
per AS (
  SELECT session_id, count(*) AS events, count(DISTINCT student_id) AS students
  FROM ev GROUP BY session_id
)
SELECT s.id AS session_id, s.room, s.source, s.started_at, s.finished_at,
       coalesce(per.events, 0) AS events, coalesce(per.students, 0) AS students,
       coalesce(per.events, 0) - coalesce(per.students, 0) AS repeated_scans
FROM attendance_session s LEFT JOIN per ON per.session_id = s.id
