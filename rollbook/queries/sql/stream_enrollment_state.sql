SELECT username, course, update_id, exported_at, status, progress, completion_date
FROM winning_updates
