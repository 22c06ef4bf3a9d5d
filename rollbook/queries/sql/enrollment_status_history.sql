WITH kept AS (
    SELECT username, course, exported_at, arg_max(status, update_id) AS status
    FROM typed_updates
    WHERE username IS NOT NULL AND course IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY username, course ORDER BY exported_at)
        - row_number() OVER (PARTITION BY username, course, status ORDER BY exported_at) AS island
    FROM kept
)
SELECT
    username,
    course,
    min(exported_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY username, course ORDER BY valid_from) AS valid_to,
    status,
    count(*) AS n_updates
FROM islands
GROUP BY username, course, status, island
