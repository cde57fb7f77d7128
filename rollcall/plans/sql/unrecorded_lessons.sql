with started as (
  select room, cast(started_at at time zone 'UTC' as date) as day,
         extract(hour from started_at at time zone 'UTC') * 60 + extract(minute from started_at at time zone 'UTC') as minute
  from attendance_session
), days as (
  select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day from started
), lessons as (
  select d.day, t.room, t.start_time, t.end_time, t.group_name
  from timetable t join days d on isodow(d.day) = t.weekday and d.day between t.first_day and t.last_day
  where t.room is not null
)
select l.day, l.room, l.start_time, list_sort(list(distinct l.group_name)) as groups
from lessons l
group by l.day, l.room, l.start_time
having not exists (
  select 1 from started s
  where s.room = l.room and s.day = l.day and s.minute >= l.start_time and s.minute < max(l.end_time))
