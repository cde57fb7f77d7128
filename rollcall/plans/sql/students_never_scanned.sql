SELECT st.id AS student_id, st.card_uid, st.group_name, st.course, st.created_at
FROM student st
WHERE NOT EXISTS (SELECT 1 FROM attendance_event e WHERE e.student_id = st.id)
