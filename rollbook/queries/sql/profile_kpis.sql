SELECT
    cohort,
    count(DISTINCT username) AS total_users,
    coalesce(round_even(
        count(username) FILTER (status = 'Completed') / nullif(total_users, 0) * 100, 0) / 100, 0)
        AS avg_completions,
    count(*) FILTER (mobile = 'YES') AS mobile_yes,
    coalesce(round_even(mobile_yes / nullif(total_users, 0) * 100 * 10, 0) / 10, 0) AS mobile_pct
FROM cohort_names LEFT JOIN (FROM cohort_rows WHERE NOT is_internal) USING (cohort)
GROUP BY cohort
