WITH shared AS (
  SELECT card_uid, min(id) AS credited
  FROM student WHERE card_uid IS NOT NULL
  GROUP BY card_uid HAVING count(*) > 1
), scanned AS (
  SELECT e.card_uid, e.student_id, count(*) AS events,
         min(e.scanned_at) FILTER (WHERE e.scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00') AS first_scan,
         max(e.scanned_at) FILTER (WHERE e.scanned_at <> TIMESTAMPTZ '0001-01-01 00:00:00+00') AS last_scan
  FROM (SELECT DISTINCT id, card_uid, student_id, scanned_at FROM attendance_event
        WHERE session_id IN (SELECT id FROM attendance_session)) e
  GROUP BY e.card_uid, e.student_id
)
SELECT st.card_uid, st.id AS student_id, st.created_at AS registered_at,
       coalesce(sc.events, 0) AS events, sc.first_scan, sc.last_scan,
       st.id = sh.credited AS credited
FROM student st
JOIN shared sh ON sh.card_uid = st.card_uid
LEFT JOIN scanned sc ON sc.card_uid = st.card_uid AND sc.student_id = st.id
