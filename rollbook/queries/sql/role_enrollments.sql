SELECT cleaned.row_id, username, role, course, status
FROM clean_enrollments AS cleaned
JOIN learner_profiles USING (username)
JOIN classify_role ON classify_role.row_id = first_row_id
WHERE NOT is_internal
