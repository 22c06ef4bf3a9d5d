SELECT cohort, month_start, count(*) FILTER (kind = 'login') AS logins
FROM month_spine
LEFT JOIN (SELECT *, date_trunc('month', time)::DATE AS month_start FROM cohort_events)
    USING (cohort, month_start)
GROUP BY ALL
