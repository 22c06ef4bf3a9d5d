SELECT window_name, rank, company, users, rate FROM company_report WHERE board = 'by_users'
