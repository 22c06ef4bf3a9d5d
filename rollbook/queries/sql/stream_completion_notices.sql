SELECT DISTINCT
    username,
    course,
    EXISTS (
        FROM clean_enrollments AS known
        WHERE known.username = typed_updates.username AND known.course = typed_updates.course
    ) AS was_enrolled,
    CASE is_active WHEN true THEN 'active' WHEN false THEN 'legacy' ELSE 'new' END AS user_was
FROM typed_updates
LEFT JOIN user_last_access USING (username)
ANTI JOIN (FROM clean_enrollments WHERE status = 'Completed') USING (username, course)
WHERE status = 'Completed' AND username IS NOT NULL AND course IS NOT NULL
