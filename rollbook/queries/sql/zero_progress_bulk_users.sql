SELECT count(DISTINCT username) AS bulk_users FROM zero_progress_rows WHERE bulk_user
