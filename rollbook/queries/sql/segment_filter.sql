SELECT row_id, username, course, company_enriched, enrollment_date, completion_date
FROM clean_enrollments
WHERE NOT is_internal AND is_active AND status = 'Completed'
