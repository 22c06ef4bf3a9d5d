SELECT
    row_id, username, course, enrollment_date,
    coalesce(enrollment_date::DATE = DATE '2024-05-12', false) AS on_cutover_day,
    count(username) OVER (PARTITION BY username) >= 5 AS bulk_user
FROM clean_enrollments
WHERE status = 'Enrolled' AND progress = 0
