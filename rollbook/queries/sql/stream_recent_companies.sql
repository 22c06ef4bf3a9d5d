SELECT DISTINCT rank, company, users, enrollments, last_enrolled
FROM company_report
WHERE board = 'recent'
