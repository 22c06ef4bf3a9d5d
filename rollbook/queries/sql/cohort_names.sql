-- The three cohorts.
SELECT unnest(['active', 'legacy', 'all']) AS cohort
