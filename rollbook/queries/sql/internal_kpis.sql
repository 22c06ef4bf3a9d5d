SELECT
    cohort,
    count(row_id) AS total,
    count(*) FILTER (status = 'Completed') AS completed,
    coalesce(round_even(completed / nullif(total, 0) * 100 * 10, 0) / 10, 0) AS completion_rate,
    count(DISTINCT username) AS unique_users,
    coalesce(round_even(completed / nullif(unique_users, 0) * 100, 0) / 100, 0) AS avg_comp
FROM cohort_names LEFT JOIN (FROM cohort_rows WHERE is_internal) USING (cohort)
GROUP BY cohort
