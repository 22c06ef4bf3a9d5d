SELECT row_number() OVER (ORDER BY count(*) DESC, day)::INT AS rank, day, count(*) AS enrollments
FROM (SELECT enrollment_date::DATE AS day FROM zero_progress_rows)
WHERE day IS NOT NULL
GROUP BY day
QUALIFY rank <= 10
