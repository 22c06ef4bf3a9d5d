SELECT
    cohort,
    count(row_id) AS total,
    count(*) FILTER (status = 'Completed') AS completed,
    count(DISTINCT username) AS unique_users,
    coalesce(round_even(completed / nullif(total, 0) * 100 * 10, 0) / 10, 0) AS completion_rate,
    count(*) FILTER (NOT is_internal) AS ext_total,
    count(*) FILTER (is_internal) AS int_total
FROM cohort_names LEFT JOIN cohort_rows USING (cohort)
GROUP BY cohort
