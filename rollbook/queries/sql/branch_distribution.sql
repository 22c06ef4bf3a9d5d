SELECT
    cohort,
    branch,
    row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, branch)::INT AS rank,
    count(*) AS enrollments
FROM cohort_rows
WHERE NOT is_internal
GROUP BY cohort, branch
