SELECT window_name, rank, company, enrollments, completions, users
FROM company_report
WHERE board = 'by_vol'
