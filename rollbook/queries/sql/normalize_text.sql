SELECT row_id, status, job_title, branch, mobile FROM clean_enrollments
