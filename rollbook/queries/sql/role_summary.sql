SELECT
    cohort,
    role,
    row_number() OVER (PARTITION BY cohort ORDER BY count(DISTINCT username) DESC, role)::INT
        AS rank,
    count(DISTINCT username) AS users,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions,
    round_even(completions / enrollments * 100 * 10, 0) / 10 AS rate
FROM role_enrollments JOIN (SELECT cohort, row_id FROM cohort_rows) USING (row_id)
GROUP BY cohort, role
