-- The latest update of each pair of user and course, typed.
SELECT * FROM typed_updates
WHERE username IS NOT NULL AND course IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY username, course ORDER BY exported_at DESC, update_id DESC)
