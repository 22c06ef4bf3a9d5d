SELECT
    cohort,
    row_number() OVER (PARTITION BY cohort ORDER BY enrollments DESC, company)::INT AS rank,
    company, enrollments, completions
FROM company_counts
QUALIFY rank <= 15
