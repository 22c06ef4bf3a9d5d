SELECT cohort, unique_users AS users, total, completed, ext_total AS external_rows FROM overall_kpis
