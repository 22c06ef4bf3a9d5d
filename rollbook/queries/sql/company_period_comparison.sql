WITH placed AS (
    SELECT
        company, comparison, username,
        enrollment_date::DATE BETWEEN start AND DATE '2026-03-18' AS enrolled_now,
        enrollment_date::DATE BETWEEN prior_start AND start - 1 AS enrolled_before,
        if(status = 'Completed', completion_date::DATE, NULL) AS completed_on,
        completed_on BETWEEN start AND DATE '2026-03-18' AS completed_now,
        completed_on BETWEEN prior_start AND start - 1 AS completed_before
    FROM company_rows, (VALUES
        ('wow', DATE '2026-03-05', DATE '2026-03-12'),
        ('mom', DATE '2026-02-01', DATE '2026-03-01'),
        ('yoy', DATE '2024-03-01', DATE '2025-03-01')
    ) AS periods(comparison, prior_start, start)
)
SELECT
    company,
    comparison,
    count(*) FILTER (enrolled_now) AS enr_cur,
    count(*) FILTER (enrolled_before) AS enr_prior,
    count(DISTINCT username) FILTER (enrolled_now) AS users_cur,
    count(DISTINCT username) FILTER (enrolled_before) AS users_prior,
    count(*) FILTER (completed_now) AS cmp_cur,
    count(*) FILTER (completed_before) AS cmp_prior
FROM placed
GROUP BY company, comparison
HAVING enr_cur + enr_prior + cmp_cur + cmp_prior > 0
