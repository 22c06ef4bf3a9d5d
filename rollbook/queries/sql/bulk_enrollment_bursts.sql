WITH moments AS (
    SELECT course, enrollment_date,
        enrollment_date - lag(enrollment_date) OVER (PARTITION BY course ORDER BY enrollment_date)
            AS gap
    FROM zero_progress_rows
    GROUP BY course, enrollment_date
), numbered AS (
    SELECT course, enrollment_date,
        count(*) FILTER (gap > INTERVAL 600 SECOND)
            OVER (PARTITION BY course ORDER BY enrollment_date) AS burst
    FROM moments
)
SELECT
    course,
    min(enrollment_date) AS started_at,
    max(enrollment_date) AS ended_at,
    count(*) AS enrollments,
    count(DISTINCT username) AS users
FROM zero_progress_rows JOIN numbered USING (course, enrollment_date)
GROUP BY course, burst
HAVING count(*) >= 5
