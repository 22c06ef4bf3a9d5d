SELECT username, max(last_access) AS last_seen, bool_or(is_active) AS is_active
FROM clean_enrollments
WHERE username IS NOT NULL
GROUP BY username
