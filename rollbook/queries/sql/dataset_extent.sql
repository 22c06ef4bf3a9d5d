SELECT
    count(*) AS total_rows,
    count(DISTINCT username) AS users,
    min(enrollment_date) AS first_enrollment,
    max(enrollment_date) AS last_enrollment,
    coalesce(strftime(first_enrollment, '%b %Y') || ' – ' || strftime(last_enrollment, '%b %Y'), '')
        AS date_range
FROM clean_enrollments
