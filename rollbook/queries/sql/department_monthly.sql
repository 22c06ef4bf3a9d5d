SELECT
    cohort,
    department,
    month_start,
    count(*) FILTER (date_trunc('month', enrollment_date) = month_start) AS enrollments
FROM cohort_rows JOIN classify_department USING (row_id) JOIN month_spine USING (cohort)
GROUP BY ALL
