SELECT DISTINCT rank, company, users, last_enrolled, rate FROM company_report WHERE board = 'recent'
