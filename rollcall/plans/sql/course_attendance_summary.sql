WITH counted AS (
  SELECT DISTINCT e.id, e.session_id, e.student_id
  FROM attendance_event e
  WHERE e.session_id IN (SELECT id FROM attendance_session)
), per AS (
  SELECT student_id, count(DISTINCT session_id) AS sessions, count(*) AS events
  FROM counted GROUP BY student_id
)
SELECT s.course, count(*) AS students, count(per.student_id) AS seen,
       CAST(coalesce(sum(per.events), 0) AS BIGINT) AS events,
       avg(coalesce(per.sessions, 0)) AS avg_sessions
FROM student s LEFT JOIN per ON per.student_id = s.id
GROUP BY s.course
