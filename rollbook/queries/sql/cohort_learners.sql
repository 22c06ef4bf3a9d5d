-- Each external learner in their own cohort and in 'all'.
SELECT unnest([if(is_active, 'active', 'legacy'), 'all']) AS cohort, * FROM learner_profiles
