WITH ev AS (
  SELECT DISTINCT e.id, e.session_id, e.student_id, e.scanned_at
  FROM attendance_event e
  WHERE e.session_id IN (SELECT id FROM attendance_session)
), per AS (
  SELECT student_id, count(DISTINCT session_id) AS sessions, count(*) AS events,
         min(scanned_at) FILTER (WHERE scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00') AS first_seen,
         max(scanned_at) FILTER (WHERE scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00') AS last_seen
  FROM ev GROUP BY student_id
)
SELECT st.id AS student_id, coalesce(per.sessions, 0) AS sessions,
       coalesce(per.events, 0) AS events, per.first_seen, per.last_seen
FROM student st LEFT JOIN per ON per.student_id = st.id
