WITH days AS (
    SELECT day::DATE AS as_of, date_trunc('month', day) AS month
    FROM generate_series(DATE '2024-05-12', DATE '2026-03-18', INTERVAL 1 DAY) AS calendar(day)
), periods AS (
    SELECT 'wow' AS comparison, as_of, as_of - 13 AS prior_start, as_of - 6 AS start FROM days
    UNION ALL
    SELECT 'mom', as_of, month - INTERVAL 1 MONTH, month FROM days
    UNION ALL
    SELECT 'yoy', as_of, month - INTERVAL 2 YEAR, month - INTERVAL 1 YEAR FROM days
), inside AS (
    SELECT cohort, comparison, as_of, kind, day >= start AS is_current, n
    FROM periods
    JOIN (SELECT cohort, kind, time::DATE AS day, count(*) AS n FROM cohort_events GROUP BY ALL)
        ON day BETWEEN prior_start AND as_of
)
SELECT
    cohort,
    comparison,
    as_of,
    sum(if(kind = 'enrollment' AND is_current, n, 0))::BIGINT AS enr_cur,
    sum(if(kind = 'enrollment' AND NOT is_current, n, 0))::BIGINT AS enr_prior,
    sum(if(kind = 'completion' AND is_current, n, 0))::BIGINT AS cmp_cur,
    sum(if(kind = 'completion' AND NOT is_current, n, 0))::BIGINT AS cmp_prior,
    sum(if(kind = 'login' AND is_current, n, 0))::BIGINT AS login_cur,
    sum(if(kind = 'login' AND NOT is_current, n, 0))::BIGINT AS login_prior
FROM (FROM cohort_names, periods) LEFT JOIN inside USING (cohort, comparison, as_of)
GROUP BY ALL
