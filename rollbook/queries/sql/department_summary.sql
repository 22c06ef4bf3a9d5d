SELECT
    cohort,
    department,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions,
    round_even(completions / enrollments * 100 * 10, 0) / 10 AS rate
FROM cohort_rows JOIN classify_department USING (row_id)
GROUP BY cohort, department
