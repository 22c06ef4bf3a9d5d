SELECT window_name, rank, company, intensity, users FROM company_report WHERE board = 'by_intensity'
