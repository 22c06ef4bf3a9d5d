SELECT window_name, top_five_share FROM company_totals WHERE companies >= 5
