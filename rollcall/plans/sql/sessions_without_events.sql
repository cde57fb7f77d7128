SELECT s.id AS session_id, s.room, s.source, s.started_at, s.finished_at
FROM attendance_session s
WHERE NOT EXISTS (SELECT 1 FROM attendance_event e WHERE e.session_id = s.id)
