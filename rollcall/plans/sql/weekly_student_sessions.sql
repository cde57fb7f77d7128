SELECT e.student_id,
       CAST(date_trunc('week', s.started_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(DISTINCT e.session_id) AS sessions, count(DISTINCT e.id) AS scans
FROM attendance_event e JOIN attendance_session s ON s.id = e.session_id
GROUP BY 1, 2
