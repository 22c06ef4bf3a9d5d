SELECT
    cohort,
    audience,
    row_number() OVER (PARTITION BY cohort, audience ORDER BY count(*) DESC, course)::INT AS rank,
    course,
    count(*) AS completions
FROM (
    SELECT *, unnest([if(is_internal, 'internal', 'external'), 'all']) AS audience FROM cohort_rows
)
WHERE status = 'Completed' AND course IS NOT NULL
GROUP BY cohort, audience, course
QUALIFY rank <= if(audience = 'all', 12, 10)
