-- How long each completed enrollment took.
SELECT row_id, date_diff('second', enrollment_date, completion_date) AS seconds
FROM clean_enrollments
WHERE status = 'Completed' AND completion_date >= enrollment_date
