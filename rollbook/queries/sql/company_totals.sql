SELECT
    window_name,
    count(company) AS companies,
    coalesce(sum(users), 0)::BIGINT AS total_users,
    coalesce(sum(enrollments), 0)::BIGINT AS total_enrollments,
    coalesce(sum(completions), 0)::BIGINT AS total_completions,
    coalesce(round_even(total_completions / nullif(total_enrollments, 0) * 100 * 10, 0) / 10, 0)
        AS rate,
    CASE WHEN companies >= 5
         THEN round_even(list_sum(max(enrollments, 5)) / total_enrollments * 100 * 10, 0) / 10
    END AS top_five_share
FROM (SELECT unnest(['all', 'last24', 'last90']) AS window_name)
LEFT JOIN company_metrics USING (window_name)
GROUP BY window_name
