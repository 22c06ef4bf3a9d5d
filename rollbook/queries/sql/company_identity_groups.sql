WITH RECURSIVE weighed AS (
    SELECT
        lower(regexp_replace(company, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name,
        lower(regexp_replace(
            split_part(email, '@', 2), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS domain,
        count(DISTINCT username) AS users
    FROM clean_enrollments
    WHERE NOT is_internal AND username IS NOT NULL AND name NOT IN ('', 'nan', 'none')
      AND domain <> '' AND domain NOT IN (FROM consumer_domains)
    GROUP BY name, domain
), links AS (
    SELECT name, domain FROM weighed
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY users DESC, domain) = 1
         OR row_number() OVER (PARTITION BY domain ORDER BY users DESC, name) = 1
), steps(kind, label, next_kind, next_label) AS (
    SELECT 'name', name, 'domain', domain FROM links
    UNION ALL
    SELECT 'domain', domain, 'name', name FROM links
), reached AS (
    FROM steps
    UNION
    SELECT reached.kind, reached.label, steps.next_kind, steps.next_label
    FROM reached JOIN steps ON steps.kind = reached.next_kind AND steps.label = reached.next_label
)
SELECT
    kind,
    label,
    min(next_label) FILTER (next_kind = 'name') AS group_name,
    count(*) AS group_size
FROM reached
GROUP BY kind, label
