SELECT row_id, company FROM company_rows
