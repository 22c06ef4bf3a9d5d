SELECT 'total' AS section, 1 AS rank, '' AS label, total::DOUBLE AS figure FROM zero_progress_kpis
UNION ALL
SELECT 'cutover_day', 1, '', cutover_day FROM zero_progress_kpis
UNION ALL
SELECT 'cutover_pct', 1, '', cutover_pct FROM zero_progress_kpis
UNION ALL
SELECT 'bulk_users', 1, '', bulk_users FROM zero_progress_bulk_users
UNION ALL
SELECT 'course', rank, course, enrollments FROM zero_progress_top_courses
UNION ALL
SELECT 'day', rank, day::VARCHAR, enrollments FROM zero_progress_top_dates
