SELECT
    username,
    count(DISTINCT company_enriched) FILTER (regexp_matches(company_enriched, '[^\pZ\t-\r\x85]'))
        AS companies,
    count(DISTINCT nullif(job_title, '')) AS job_titles,
    count(*) FILTER (is_internal) AS internal_rows,
    count(*) FILTER (NOT is_internal) AS external_rows
FROM clean_enrollments
WHERE username IS NOT NULL
GROUP BY username
HAVING companies > 1 OR job_titles > 1 OR least(internal_rows, external_rows) > 0
