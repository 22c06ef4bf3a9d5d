SELECT cohort, coalesce(strftime(max(last_access), '%b %d, %Y'), '—') AS last_login
FROM cohort_names LEFT JOIN cohort_rows USING (cohort)
GROUP BY cohort
