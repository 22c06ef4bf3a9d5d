SELECT
    course,
    count(*) AS enrollments,
    count(DISTINCT username) AS users,
    count(*) FILTER (status = 'Enrolled' AND progress = 0) AS zero_progress,
    count(*) FILTER (status = 'In Progress') AS in_progress,
    count(*) FILTER (status = 'Completed') AS completions,
    round_even(completions / enrollments * 100 * 10, 0) / 10 AS rate,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(9 * count(seconds) + 9) // 10] AS p90_seconds
FROM clean_enrollments LEFT JOIN completion_durations USING (row_id)
WHERE course IS NOT NULL
GROUP BY course
