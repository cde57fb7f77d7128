SELECT DISTINCT * FROM (
SELECT 'student' AS table_name, 'id_not_null' AS rule, id AS row_id FROM student WHERE id IS NULL
UNION ALL
SELECT 'student' AS table_name, 'full_name_not_null' AS rule, id AS row_id FROM student WHERE full_name IS NULL
UNION ALL
SELECT 'student' AS table_name, 'course_not_null' AS rule, id AS row_id FROM student WHERE course IS NULL
UNION ALL
SELECT 'student' AS table_name, 'group_name_not_null' AS rule, id AS row_id FROM student WHERE group_name IS NULL
UNION ALL
SELECT 'student' AS table_name, 'card_uid_not_null' AS rule, id AS row_id FROM student WHERE card_uid IS NULL
UNION ALL
SELECT 'student' AS table_name, 'created_at_not_null' AS rule, id AS row_id FROM student WHERE created_at IS NULL
UNION ALL
SELECT 'student', 'primary_key', id FROM student WHERE id IN (SELECT id FROM student GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'attendance_session' AS table_name, 'id_not_null' AS rule, id AS row_id FROM attendance_session WHERE id IS NULL
UNION ALL
SELECT 'attendance_session' AS table_name, 'room_not_null' AS rule, id AS row_id FROM attendance_session WHERE room IS NULL
UNION ALL
SELECT 'attendance_session' AS table_name, 'source_not_null' AS rule, id AS row_id FROM attendance_session WHERE source IS NULL
UNION ALL
SELECT 'attendance_session' AS table_name, 'started_at_not_null' AS rule, id AS row_id FROM attendance_session WHERE started_at IS NULL
UNION ALL
SELECT 'attendance_session' AS table_name, 'created_at_not_null' AS rule, id AS row_id FROM attendance_session WHERE created_at IS NULL
UNION ALL
SELECT 'attendance_session', 'primary_key', id FROM attendance_session WHERE id IN (SELECT id FROM attendance_session GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'attendance_event' AS table_name, 'id_not_null' AS rule, id AS row_id FROM attendance_event WHERE id IS NULL
UNION ALL
SELECT 'attendance_event' AS table_name, 'session_id_not_null' AS rule, id AS row_id FROM attendance_event WHERE session_id IS NULL
UNION ALL
SELECT 'attendance_event' AS table_name, 'student_id_not_null' AS rule, id AS row_id FROM attendance_event WHERE student_id IS NULL
UNION ALL
SELECT 'attendance_event' AS table_name, 'card_uid_not_null' AS rule, id AS row_id FROM attendance_event WHERE card_uid IS NULL
UNION ALL
SELECT 'attendance_event' AS table_name, 'scanned_at_not_null' AS rule, id AS row_id FROM attendance_event WHERE scanned_at IS NULL
UNION ALL
SELECT 'attendance_event' AS table_name, 'created_at_not_null' AS rule, id AS row_id FROM attendance_event WHERE created_at IS NULL
UNION ALL
SELECT 'attendance_event', 'primary_key', id FROM attendance_event WHERE id IN (SELECT id FROM attendance_event GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'student', 'card_uid_unique', id FROM student WHERE card_uid IN (SELECT card_uid FROM student GROUP BY card_uid HAVING count(*) > 1)
UNION ALL
SELECT 'student', 'course_check', id FROM student WHERE course IS NOT NULL AND course NOT BETWEEN 1 AND 4
UNION ALL
SELECT 'attendance_session', 'finished_check', id FROM attendance_session WHERE finished_at < started_at
UNION ALL
SELECT 'attendance_event', 'session_fk', id FROM attendance_event e WHERE e.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attendance_session s WHERE s.id = e.session_id)
UNION ALL
SELECT 'attendance_event', 'student_fk', id FROM attendance_event e WHERE e.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM student s WHERE s.id = e.student_id)
)
