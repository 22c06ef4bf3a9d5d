WITH steps AS (
    SELECT
        course AS from_course,
        lead(course) OVER (PARTITION BY username ORDER BY min(enrollment_date), course) AS to_course
    FROM clean_enrollments
    WHERE username IS NOT NULL AND course IS NOT NULL AND enrollment_date IS NOT NULL
    GROUP BY username, course
)
SELECT
    from_course,
    to_course,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_course) AS share
FROM steps
WHERE to_course IS NOT NULL
GROUP BY from_course, to_course
