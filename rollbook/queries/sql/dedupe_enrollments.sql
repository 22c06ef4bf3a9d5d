SELECT
    username, course, row_id, status, enrollment_date, completion_date,
    count(*) OVER (PARTITION BY username, course) AS n_rows
FROM clean_enrollments
WHERE username IS NOT NULL AND course IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY username, course
    ORDER BY list_position(['Completed', 'In Progress', 'Enrolled'], status) NULLS LAST,
             enrollment_date DESC NULLS LAST, row_id)
