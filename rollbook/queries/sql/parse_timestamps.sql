SELECT row_id, last_access, completion_date, enrollment_date FROM clean_enrollments
