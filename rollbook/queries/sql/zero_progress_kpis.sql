SELECT
    count(*) AS total,
    count(*) FILTER (on_cutover_day) AS cutover_day,
    coalesce(round_even(cutover_day / nullif(total, 0) * 100 * 10, 0) / 10, 0) AS cutover_pct
FROM zero_progress_rows
