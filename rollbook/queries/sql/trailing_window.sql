SELECT window_name, row_id, company, enrollment_date
FROM company_rows
JOIN (
    SELECT window_name, (SELECT max(enrollment_date) FROM clean_enrollments) - to_days(n) AS cutoff
    FROM (VALUES ('all', NULL), ('last24', 730), ('last90', 90)) AS lengths(window_name, n)
) ON cutoff IS NULL OR enrollment_date >= cutoff
