-- Each cleaned row in its own cohort and in 'all'.
SELECT unnest([if(is_active, 'active', 'legacy'), 'all']) AS cohort, * FROM clean_enrollments
