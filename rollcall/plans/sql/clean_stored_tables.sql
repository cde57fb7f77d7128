WITH roster AS (
  SELECT id, CASE WHEN course NOT BETWEEN 1 AND 4 THEN 'course_check'
                  WHEN id > min(id) FILTER (WHERE course BETWEEN 1 AND 4) OVER (PARTITION BY card_uid)
                  THEN 'card_uid_unique' END AS rule
  FROM student
), held AS (
  SELECT id, CASE WHEN finished_at < started_at THEN 'finished_check' END AS rule FROM attendance_session
), scans AS (
  SELECT DISTINCT id, CASE
    WHEN session_id NOT IN (SELECT id FROM held WHERE rule IS NULL) THEN 'session_fk'
    WHEN student_id NOT IN (SELECT id FROM roster WHERE rule IS NULL) THEN 'student_fk' END AS rule
  FROM attendance_event
)
SELECT 'student' AS table_name, id AS row_id, rule FROM roster WHERE rule IS NOT NULL
UNION ALL SELECT 'attendance_session', id, rule FROM held WHERE rule IS NOT NULL
UNION ALL SELECT 'attendance_event', id, rule FROM scans WHERE rule IS NOT NULL
