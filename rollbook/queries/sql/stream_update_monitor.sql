SELECT
    date_trunc('hour', exported_at) AS hour_start,
    count(*) AS updates,
    count(*) FILTER (received_at > exported_at + INTERVAL 24 HOUR) AS late,
    count(*) FILTER (username IS NULL OR course IS NULL) AS keyless,
    count(*) FILTER (status = 'Enrolled' AND progress = 0) AS zero_progress
FROM typed_updates
GROUP BY hour_start
