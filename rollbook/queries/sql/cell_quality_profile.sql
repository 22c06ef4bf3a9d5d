WITH cells AS (
    SELECT row_id, column_name, cell, cell NOT IN (FROM missing_tokens) AS is_present
    FROM enrollments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    column_name,
    count(row_id) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (NOT is_present) AS n_token,
    count(*) FILTER (is_present AND regexp_matches(cell, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$'))
        AS n_padded,
    count(*) FILTER (is_present AND CASE column_name
        WHEN 'last_access' THEN last_access IS NULL
        WHEN 'completion_date' THEN completion_date IS NULL
        WHEN 'enrollment_date' THEN enrollment_date IS NULL
        WHEN 'progress' THEN NOT has_valid_progress END) AS n_invalid,
    count(DISTINCT cell) FILTER (is_present) AS n_distinct,
    coalesce(max(length(cell)) FILTER (is_present), 0) AS max_length
FROM (SELECT column_name FROM (DESCRIBE enrollments) WHERE column_name <> 'row_id')
LEFT JOIN (cells JOIN typed_cells USING (row_id)) USING (column_name)
GROUP BY column_name
