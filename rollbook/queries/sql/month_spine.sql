SELECT cohort, month::DATE AS month_start, strftime(month, '%b %Y') AS label
FROM (
    SELECT cohort, unnest(generate_series(
        date_trunc('month', min(enrollment_date)), max(enrollment_date), INTERVAL 1 MONTH)) AS month
    FROM cohort_rows
    GROUP BY cohort
)
