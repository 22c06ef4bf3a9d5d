-- Each day's whole table is built anew from the updates received by then.
WITH days AS (
    SELECT DISTINCT received_at::DATE AS run_day FROM typed_updates
), winners AS (
    SELECT * FROM days JOIN typed_updates ON received_at::DATE <= run_day
    WHERE username IS NOT NULL AND course IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_day, username, course ORDER BY exported_at DESC, update_id DESC)
), merged AS (
    FROM (FROM clean_enrollments, days) ANTI JOIN winners USING (run_day, username, course)
    UNION ALL BY NAME
    FROM winners
), visited AS (
    SELECT *, max(last_access) OVER (PARTITION BY run_day, username) AS last_seen FROM merged
)
SELECT
    run_day,
    count(*) AS total_rows,
    count(DISTINCT username) AS users,
    count(DISTINCT username) FILTER (last_seen > TIMESTAMP '2024-05-12') AS active_users,
    users - active_users AS legacy_users,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (NOT is_internal) AS external_rows,
    count(*) FILTER (status = 'Enrolled' AND progress = 0) AS zero_progress_rows,
    count(DISTINCT company_enriched) FILTER (
        NOT is_internal AND regexp_matches(company_enriched, '[^\pZ\t-\r\x85]')) AS companies,
    count(*) FILTER (run_day - enrollment_date::DATE BETWEEN 0 AND 6) AS week_enrollments,
    count(*) FILTER (status = 'Completed' AND run_day - completion_date::DATE BETWEEN 0 AND 6)
        AS week_completions,
    count(DISTINCT username) FILTER (run_day - last_seen::DATE BETWEEN 0 AND 6) AS week_logins
FROM visited
GROUP BY run_day
