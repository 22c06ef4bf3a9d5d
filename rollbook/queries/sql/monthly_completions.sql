SELECT
    cohort,
    month_start,
    count(*) FILTER (status = 'Completed') AS completions,
    count(*) FILTER (status = 'Completed' AND NOT is_internal) AS external_completions
FROM month_spine
LEFT JOIN (SELECT *, date_trunc('month', completion_date)::DATE AS month_start FROM cohort_rows)
    USING (cohort, month_start)
GROUP BY ALL
