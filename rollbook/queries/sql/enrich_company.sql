SELECT row_id, company_enriched FROM clean_enrollments
