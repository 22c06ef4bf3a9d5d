WITH panels AS (
    SELECT 'external_kpis' AS panel, '' AS item, * FROM external_kpis
    UNION ALL BY NAME
    SELECT 'internal_kpis' AS panel, '' AS item, * FROM internal_kpis
    UNION ALL BY NAME
    SELECT 'overall_kpis' AS panel, '' AS item, * FROM overall_kpis
    UNION ALL BY NAME
    SELECT 'profile_kpis' AS panel, '' AS item, * FROM profile_kpis
    UNION ALL BY NAME
    SELECT 'department_summary' AS panel, * RENAME (department AS item) FROM department_summary
    UNION ALL BY NAME
    SELECT 'department_monthly' AS panel, concat_ws('|', department, month_start) AS item,
        cohort, enrollments
    FROM department_monthly
    UNION ALL BY NAME
    SELECT 'completion_histogram' AS panel, bucket::VARCHAR AS item, * EXCLUDE (bucket)
    FROM completion_histogram
    UNION ALL BY NAME
    SELECT 'role_summary' AS panel, * RENAME (role AS item) FROM role_summary
    UNION ALL BY NAME
    SELECT 'branch_distribution' AS panel, * RENAME (branch AS item) FROM branch_distribution
    UNION ALL BY NAME
    SELECT 'monthly_enrollments' AS panel, month_start::VARCHAR AS item, * EXCLUDE (month_start)
    FROM monthly_enrollments
    UNION ALL BY NAME
    SELECT 'monthly_completions' AS panel, month_start::VARCHAR AS item, * EXCLUDE (month_start)
    FROM monthly_completions
    UNION ALL BY NAME
    SELECT 'monthly_logins' AS panel, month_start::VARCHAR AS item, * EXCLUDE (month_start)
    FROM monthly_logins
    UNION ALL BY NAME
    SELECT 'top_courses' AS panel, concat_ws('|', audience, rank) AS item,
        cohort, course, completions
    FROM top_courses
    UNION ALL BY NAME
    SELECT 'top_companies' AS panel, rank::VARCHAR AS item, * EXCLUDE (rank) FROM top_companies
    UNION ALL BY NAME
    SELECT 'top_users' AS panel, rank::VARCHAR AS item, * EXCLUDE (rank) FROM top_users
), texts AS (
    SELECT cohort, panel, item, label, course, company, username, job_title FROM panels
), numbers AS (
    SELECT cohort, panel, item,
        COLUMNS(* EXCLUDE (cohort, panel, item, label, course, company, username, job_title))
            ::DOUBLE
    FROM panels
)
FROM numbers UNPIVOT (number_value FOR measure IN (COLUMNS(* EXCLUDE (cohort, panel, item))))
UNION ALL BY NAME
FROM texts UNPIVOT (text_value FOR measure IN (COLUMNS(* EXCLUDE (cohort, panel, item))))
