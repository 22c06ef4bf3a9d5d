SELECT row_id, is_internal FROM clean_enrollments
