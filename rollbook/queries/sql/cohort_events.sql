-- The time of each enrollment, each completion and each user's latest visit.
SELECT cohort, 'enrollment' AS kind, enrollment_date AS time FROM cohort_rows
UNION ALL
SELECT cohort, 'completion', completion_date FROM cohort_rows WHERE status = 'Completed'
UNION ALL
SELECT cohort, 'login', max(last_access) FROM cohort_rows
WHERE username IS NOT NULL
GROUP BY cohort, username
