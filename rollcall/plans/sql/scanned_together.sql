with scans as (
  select distinct e.session_id, e.student_id, e.scanned_at
  from attendance_event e
  where e.session_id in (select id from attendance_session) and year(e.scanned_at at time zone 'UTC') > 1
), close as (
  select a.student_id as student_a, b.student_id as student_b, count(distinct a.session_id) as close_sessions
  from scans a join scans b on a.session_id = b.session_id and a.student_id < b.student_id
    and b.scanned_at between a.scanned_at - interval 10 seconds and a.scanned_at + interval 10 seconds
  group by 1, 2 having count(distinct a.session_id) >= 3
)
select c.student_a, c.student_b, c.close_sessions, count(distinct a.session_id) as shared_sessions
from close c join scans a on a.student_id = c.student_a join scans b on b.student_id = c.student_b and b.session_id = a.session_id
group by 1, 2, 3
