SELECT
    grouping(c, a, b, y)::INT AS rolled_up,
    coalesce(c, '*') AS cohort,
    coalesce(a, '*') AS audience,
    coalesce(b, '*') AS branch,
    coalesce(y, '*') AS enrollment_year,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions,
    count(DISTINCT username) AS users
FROM (
    SELECT
        username, status,
        if(is_active, 'active', 'legacy') AS c,
        if(is_internal, 'internal', 'external') AS a,
        branch AS b,
        coalesce(year(enrollment_date)::VARCHAR, 'unknown') AS y
    FROM clean_enrollments
)
GROUP BY CUBE (c, a, b, y)
HAVING count(*) > 0
