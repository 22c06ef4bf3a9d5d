SELECT
    username,
    min(row_id) AS first_row_id,
    arg_min(job_title, row_id) AS job_title,
    arg_min(company_enriched, row_id) AS company,
    bool_or(is_active) AS is_active,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions
FROM clean_enrollments
WHERE NOT is_internal AND username IS NOT NULL
GROUP BY username
