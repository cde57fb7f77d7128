SELECT 'student' AS table_name, 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM student
UNION ALL
SELECT 'student' AS table_name, 'full_name_not_null' AS rule, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM student
UNION ALL
SELECT 'student' AS table_name, 'course_not_null' AS rule, count(*) FILTER (WHERE course IS NULL) AS violations FROM student
UNION ALL
SELECT 'student' AS table_name, 'group_name_not_null' AS rule, count(*) FILTER (WHERE group_name IS NULL) AS violations FROM student
UNION ALL
SELECT 'student' AS table_name, 'card_uid_not_null' AS rule, count(*) FILTER (WHERE card_uid IS NULL) AS violations FROM student
UNION ALL
SELECT 'student' AS table_name, 'created_at_not_null' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM student
UNION ALL
SELECT 'student', 'primary_key', count(*) - count(DISTINCT id) FROM student
UNION ALL
SELECT 'student', 'card_uid_unique', count(*) - count(DISTINCT card_uid) FROM student
UNION ALL
SELECT 'student', 'course_check', count(*) FILTER (WHERE course IS NOT NULL AND course NOT BETWEEN 1 AND 4) FROM student
UNION ALL
SELECT 'attendance_session' AS table_name, 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM attendance_session
UNION ALL
SELECT 'attendance_session' AS table_name, 'room_not_null' AS rule, count(*) FILTER (WHERE room IS NULL) AS violations FROM attendance_session
UNION ALL
SELECT 'attendance_session' AS table_name, 'source_not_null' AS rule, count(*) FILTER (WHERE source IS NULL) AS violations FROM attendance_session
UNION ALL
SELECT 'attendance_session' AS table_name, 'started_at_not_null' AS rule, count(*) FILTER (WHERE started_at IS NULL) AS violations FROM attendance_session
UNION ALL
SELECT 'attendance_session' AS table_name, 'created_at_not_null' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM attendance_session
UNION ALL
SELECT 'attendance_session', 'primary_key', count(*) - count(DISTINCT id) FROM attendance_session
UNION ALL
SELECT 'attendance_session', 'finished_check', count(*) FILTER (WHERE finished_at < started_at) FROM attendance_session
UNION ALL
SELECT 'attendance_event' AS table_name, 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event' AS table_name, 'session_id_not_null' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event' AS table_name, 'student_id_not_null' AS rule, count(*) FILTER (WHERE student_id IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event' AS table_name, 'card_uid_not_null' AS rule, count(*) FILTER (WHERE card_uid IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event' AS table_name, 'scanned_at_not_null' AS rule, count(*) FILTER (WHERE scanned_at IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event' AS table_name, 'created_at_not_null' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM attendance_event
UNION ALL
SELECT 'attendance_event', 'primary_key', count(*) - count(DISTINCT id) FROM attendance_event
UNION ALL
SELECT 'attendance_event', 'session_fk', count(*) FROM attendance_event e WHERE e.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attendance_session s WHERE s.id = e.session_id)
UNION ALL
SELECT 'attendance_event', 'student_fk', count(*) FROM attendance_event e WHERE e.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM student s WHERE s.id = e.student_id)
