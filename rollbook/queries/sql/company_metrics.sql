SELECT
    window_name,
    company,
    count(DISTINCT username) AS users,
    count(*) AS enrollments,
    count(*) FILTER (status = 'Completed') AS completions,
    round_even(completions / enrollments * 100 * 10, 0) / 10 AS rate,
    round_even(enrollments / greatest(users, 1) * 10, 0) / 10 AS intensity
FROM trailing_window JOIN company_rows USING (row_id, company)
GROUP BY window_name, company
