WITH favourites AS (
    SELECT company, course AS top_course
    FROM company_rows
    WHERE status = 'Completed' AND course IS NOT NULL
    GROUP BY company, course
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, course) = 1
)
SELECT
    company,
    row_number() OVER by_size AS rank,
    count(*) AS enrollments,
    count(DISTINCT username) AS users,
    count(DISTINCT username) FILTER (is_active) AS active_users,
    count(*) FILTER (status = 'Enrolled' AND progress = 0) AS zero_progress,
    top_course,
    max(enrollment_date) AS last_enrolled,
    sum(count(*)) OVER by_size / sum(count(*)) OVER () AS cumulative_share
FROM company_rows LEFT JOIN favourites USING (company)
GROUP BY company, top_course
WINDOW by_size AS (ORDER BY count(*) DESC, company)
