SELECT
    cohort,
    company_enriched AS company,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions,
    count(*) FILTER (status = 'In Progress') AS in_progress,
    count(*) FILTER (status = 'Enrolled') AS enrolled_only
FROM cohort_rows
WHERE NOT is_internal
GROUP BY cohort, company_enriched
