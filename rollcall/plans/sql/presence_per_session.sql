WITH ev AS (
  SELECT DISTINCT e.id, e.session_id, e.student_id, e.scanned_at,
         e.scanned_at = TIMESTAMPTZ '0001-01-01 00:00:00+00' AS zero
  FROM attendance_event e
  WHERE e.session_id IN (SELECT id FROM attendance_session)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, student_id
                               ORDER BY zero, scanned_at, id) AS rn
  FROM ev
)
SELECT session_id, student_id, count(*) AS scans,
       min(scanned_at) FILTER (WHERE NOT zero) AS first_scan,
       max(scanned_at) FILTER (WHERE NOT zero) AS last_scan,
       max(id) FILTER (WHERE rn = 1) AS first_event_id
FROM ranked GROUP BY session_id, student_id
