SELECT
    company,
    row_number() OVER (PARTITION BY company ORDER BY completions DESC, first_row_id)::INT AS rank,
    username, completions, enrollments
FROM (
    SELECT
        company, username,
        count(*) FILTER (status = 'Completed') AS completions,
        count(*) AS enrollments,
        min(row_id) AS first_row_id
    FROM company_rows
    WHERE username IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
