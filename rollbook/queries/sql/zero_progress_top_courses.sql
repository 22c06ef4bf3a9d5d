SELECT
    row_number() OVER (ORDER BY count(*) DESC, course)::INT AS rank,
    course,
    count(*) AS enrollments
FROM zero_progress_rows
WHERE course IS NOT NULL
GROUP BY course
QUALIFY rank <= 12
