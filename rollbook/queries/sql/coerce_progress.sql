SELECT row_id, progress FROM clean_enrollments
