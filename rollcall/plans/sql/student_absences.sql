WITH started AS (
  SELECT id, room, started_at AT TIME ZONE 'UTC' AS at FROM attendance_session
), held AS (
  SELECT DISTINCT s.id, t.group_name, CAST(date_trunc('week', s.at) AS DATE) AS week_start
  FROM started s JOIN timetable t
    ON t.room = s.room AND t.weekday = isodow(s.at) AND CAST(s.at AS DATE) BETWEEN t.first_day AND t.last_day
   AND hour(s.at) * 60 + minute(s.at) >= t.start_time AND hour(s.at) * 60 + minute(s.at) < t.end_time
), scanned AS (
  SELECT DISTINCT session_id, student_id FROM attendance_event
)
SELECT st.id AS student_id, h.week_start, count(*) AS sessions, count(*) - count(sc.session_id) AS missed
FROM student st
JOIN held h ON h.group_name = st.group_name
LEFT JOIN scanned sc ON sc.session_id = h.id AND sc.student_id = st.id
GROUP BY st.id, h.week_start
