SELECT 'session' AS kind, request_id, count(*) AS copies, min(received_at) AS received_at
FROM session_requests GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'student' AS kind, request_id, count(*) AS copies, min(received_at) AS received_at
FROM student_requests GROUP BY request_id HAVING count(*) > 1
