WITH finished AS (
    SELECT username, course, count(*) OVER (PARTITION BY course) AS users
    FROM clean_enrollments
    WHERE status = 'Completed' AND username IS NOT NULL AND course IS NOT NULL
    GROUP BY username, course
)
SELECT
    a.course AS course_a,
    b.course AS course_b,
    count(*) AS users_both,
    a.users AS users_a,
    b.users AS users_b,
    count(*) * (SELECT count(DISTINCT username) FROM finished) / (a.users * b.users) AS lift
FROM finished AS a JOIN finished AS b ON a.username = b.username AND a.course < b.course
GROUP BY a.course, b.course, a.users, b.users
HAVING count(*) >= 5
