WITH names AS (
    SELECT
        lower(regexp_replace(company_enriched, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            AS name,
        count(*) AS n
    FROM clean_enrollments
    WHERE NOT is_internal AND length(name) >= 5
    GROUP BY name
), shortened AS (
    SELECT name, unnest(range(length(name))) AS spot, name[:spot] || name[spot + 2:] AS rest
    FROM names
), near AS (
    SELECT a.name AS one, b.name AS other FROM shortened AS a JOIN shortened AS b USING (spot, rest)
    UNION
    SELECT name, rest FROM shortened
    UNION
    SELECT rest, name FROM shortened
)
SELECT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
FROM near JOIN names AS a ON a.name = one JOIN names AS b ON b.name = other
WHERE one < other
