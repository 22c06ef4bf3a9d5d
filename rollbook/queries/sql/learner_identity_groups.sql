WITH RECURSIVE accounts AS (
    SELECT DISTINCT username, CASE WHEN contains(email, '@')
        THEN lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    END AS address
    FROM master_cells
    WHERE username IS NOT NULL
), reached(username, other) AS (
    SELECT DISTINCT username, username FROM accounts
    UNION
    SELECT reached.username, there.username
    FROM reached
    JOIN accounts AS here ON here.username = other
    JOIN accounts AS there ON there.address = here.address
)
SELECT username, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY username
