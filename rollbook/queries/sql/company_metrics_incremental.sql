SELECT
    company_enriched AS company,
    count(DISTINCT username) AS users,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions
FROM (
    FROM clean_enrollments ANTI JOIN winning_updates USING (username, course)
    UNION ALL BY NAME
    FROM winning_updates
)
WHERE NOT is_internal AND regexp_matches(company_enriched, '[^\pZ\t-\r\x85]')
GROUP BY company_enriched
