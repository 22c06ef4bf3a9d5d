WITH inside AS (
    SELECT cohort, period_id, kind
    FROM report_periods JOIN cohort_events ON time >= starts_at AND time < ends_at
)
SELECT
    cohort,
    period_id,
    count(*) FILTER (kind = 'enrollment') AS enrollments,
    count(*) FILTER (kind = 'completion') AS completions,
    count(*) FILTER (kind = 'login') AS logins
FROM (SELECT cohort, period_id FROM cohort_names, report_periods)
LEFT JOIN inside USING (cohort, period_id)
GROUP BY ALL
