SELECT
    count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (NOT is_active) AS legacy_users,
    count(*) AS total_users,
    coalesce(round_even(legacy_users / nullif(total_users, 0) * 100 * 10, 0) / 10, 0) AS legacy_pct
FROM user_last_access
