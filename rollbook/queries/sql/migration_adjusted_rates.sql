SELECT
    cohort,
    audience,
    count(row_id) AS total,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (row_id IN (SELECT row_id FROM zero_progress_rows WHERE on_cutover_day))
        AS excluded,
    coalesce(round_even(completed / nullif(total, 0) * 100 * 10, 0) / 10, 0) AS rate,
    coalesce(round_even(completed / nullif(total - excluded, 0) * 100 * 10, 0) / 10, 0)
        AS adjusted_rate
FROM (SELECT cohort, unnest(['internal', 'external', 'all']) AS audience FROM cohort_names)
LEFT JOIN (
    SELECT *, unnest([if(is_internal, 'internal', 'external'), 'all']) AS audience FROM cohort_rows
) USING (cohort, audience)
GROUP BY cohort, audience
