SELECT window_name, rank, company, rate, enrollments FROM company_report WHERE board = 'by_rate'
