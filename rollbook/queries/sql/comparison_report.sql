SELECT
    cohort, comparison, range_cur, range_prior,
    enr_cur, enr_prior, cmp_cur, cmp_prior, login_cur, login_prior, last_login
FROM comparison_backfill
JOIN last_login USING (cohort)
JOIN (VALUES
    ('wow', 'Mar 12 – Mar 18', 'Mar 5 – Mar 11'),
    ('mom', 'March 2026', 'February 2026'),
    ('yoy', 'Mar 2025 – Mar 2026', 'Mar 2024 – Feb 2025')
) AS captions(comparison, range_cur, range_prior) USING (comparison)
WHERE as_of = DATE '2026-03-18'
