SELECT cohort, month_start, external_in_progress FROM monthly_enrollments
