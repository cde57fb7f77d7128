SELECT group_name, course, count(*) AS students,
       min(created_at) AS first_registered, max(created_at) AS last_registered
FROM student
GROUP BY group_name, course
