SELECT
    cohort,
    month_start,
    label,
    count(row_id) AS enrollments,
    count(*) FILTER (NOT is_internal) AS external_enrollments,
    count(*) FILTER (NOT is_internal AND status = 'In Progress') AS external_in_progress
FROM month_spine
LEFT JOIN (SELECT *, date_trunc('month', enrollment_date)::DATE AS month_start FROM cohort_rows)
    USING (cohort, month_start)
GROUP BY ALL
