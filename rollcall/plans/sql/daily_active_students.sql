SELECT CAST(s.started_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT e.student_id) AS students, count(DISTINCT e.session_id) AS sessions,
       count(DISTINCT s.room) AS rooms, count(DISTINCT e.id) AS events
FROM attendance_event e
JOIN attendance_session s ON s.id = e.session_id
JOIN student st ON st.id = e.student_id
GROUP BY 1
