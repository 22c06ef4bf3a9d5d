SELECT row_id, is_active FROM clean_enrollments
