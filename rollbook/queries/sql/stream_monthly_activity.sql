SELECT
    if(is_internal, 'internal', 'external') AS audience,
    date_trunc('month', time)::DATE AS month_start,
    count(*) FILTER (is_start) AS enrollments,
    count(*) FILTER (is_start AND status = 'In Progress') AS in_progress,
    count(*) FILTER (NOT is_start) AS completions
FROM (
    SELECT is_internal, status, enrollment_date AS time, true AS is_start FROM clean_enrollments
    UNION ALL
    SELECT is_internal, status, completion_date, false FROM clean_enrollments
    WHERE status = 'Completed'
)
WHERE time IS NOT NULL
GROUP BY ALL
