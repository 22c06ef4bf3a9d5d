SELECT
    company,
    month_end,
    count(*) AS enrollments,
    count(DISTINCT username) AS users,
    count(*) FILTER (status = 'Completed') AS completions
FROM company_rows
JOIN (SELECT last_day(month_start) AS month_end FROM month_spine WHERE cohort = 'all')
    ON enrollment_date::DATE BETWEEN month_end - 89 AND month_end
GROUP BY ALL
