-- The external rows that name a company.
SELECT * REPLACE (company_enriched AS company)
FROM clean_enrollments
WHERE NOT is_internal AND regexp_matches(company_enriched, '[^\pZ\t-\r\x85]')
