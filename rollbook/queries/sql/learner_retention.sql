WITH dated AS (
    SELECT username, date_trunc('month', enrollment_date)::DATE AS month
    FROM clean_enrollments
    WHERE username IS NOT NULL AND enrollment_date IS NOT NULL
), starts AS (
    SELECT username, min(month) AS first_month, count(*) OVER (PARTITION BY min(month)) AS starters
    FROM dated
    GROUP BY username
)
SELECT
    first_month,
    date_diff('month', first_month, month)::INT AS months_later,
    count(DISTINCT username) AS users,
    starters,
    users / starters AS share
FROM dated JOIN starts USING (username)
GROUP BY first_month, months_later, starters
