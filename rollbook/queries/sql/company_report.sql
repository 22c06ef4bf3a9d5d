WITH entries AS (
    SELECT 'by_users' AS board, users::DOUBLE AS score, NULL::DATE AS day, * FROM company_metrics
    UNION ALL
    SELECT 'by_vol', enrollments, NULL, * FROM company_metrics
    UNION ALL
    SELECT 'by_rate', rate, NULL, * FROM company_metrics WHERE enrollments >= 15
    UNION ALL
    SELECT 'by_intensity', intensity, NULL, * FROM company_metrics WHERE users >= 5
    UNION ALL
    SELECT 'recent', users, day, unnest(['all', 'last24', 'last90']), * EXCLUDE (window_name, day)
    FROM company_metrics
    JOIN (SELECT company, max(enrollment_date)::DATE AS day FROM company_rows GROUP BY company)
        USING (company)
    WHERE window_name = 'last90' AND day IS NOT NULL
)
SELECT
    window_name,
    board,
    row_number() OVER (PARTITION BY window_name, board ORDER BY score DESC, company)::INT AS rank,
    company, users, enrollments, completions, rate, intensity,
    day AS last_enrolled
FROM entries
QUALIFY rank <= 10
