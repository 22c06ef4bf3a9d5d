SELECT * EXCLUDE (comparison, last_login) FROM comparison_report WHERE comparison = 'mom'
