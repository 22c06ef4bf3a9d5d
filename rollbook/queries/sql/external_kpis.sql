SELECT
    cohort,
    count(row_id) AS total,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status = 'In Progress') AS in_progress,
    count(*) FILTER (status = 'Enrolled') AS enrolled_only,
    coalesce(round_even(completed / nullif(total, 0) * 100 * 10, 0) / 10, 0) AS completion_rate,
    count(DISTINCT company_enriched) AS unique_companies
FROM cohort_names LEFT JOIN (FROM cohort_rows WHERE NOT is_internal) USING (cohort)
GROUP BY cohort
