SELECT * FROM (
    SELECT row_id, unnest([
        if(username IS NULL, 'no_username', NULL),
        if(course IS NULL, 'no_course', NULL),
        if(enrollment_date IS NULL, 'no_enrollment_date', NULL),
        if(status NOT IN ('Completed', 'In Progress', 'Enrolled'), 'unknown_status', NULL),
        if(status = 'Completed' AND completion_date IS NULL, 'completed_undated', NULL),
        if(status = 'Completed' AND completion_date < enrollment_date,
           'completed_before_enrolled', NULL),
        if(progress < 0 OR progress > 100, 'progress_range', NULL)
    ]) AS problem
    FROM clean_enrollments
) WHERE problem IS NOT NULL
UNION ALL
SELECT unnest(copies[2:]), 'repeat'
FROM (
    SELECT * EXCLUDE (row_id), list(row_id ORDER BY row_id) AS copies FROM enrollments GROUP BY ALL
)
