SELECT
    count(*) AS total_rows,
    count(DISTINCT username) AS users,
    count(DISTINCT username) FILTER (is_active) AS active_users,
    count(DISTINCT username) FILTER (NOT is_active) AS legacy_users,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (NOT is_internal) AS external_rows,
    count(*) FILTER (status = 'Enrolled' AND progress = 0) AS zero_progress_rows,
    (SELECT count(DISTINCT company) FROM company_rows) AS companies,
    count(*) FILTER (enrollment_date::DATE BETWEEN DATE '2026-03-12' AND DATE '2026-03-18')
        AS week_enrollments,
    (SELECT date_range FROM dataset_extent) AS date_range
FROM clean_enrollments
