SELECT room, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       coalesce(sum((epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0)
                FILTER (WHERE finished_at IS NOT NULL AND finished_at >= started_at), 0.0) AS minutes,
       min(started_at) AS first_start, max(finished_at) AS last_end
FROM attendance_session
GROUP BY 1, 2
