-- The master with missing-value tokens as null.
SELECT
    row_id,
    CASE WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN (FROM missing_tokens)
         THEN COLUMNS(* EXCLUDE (row_id)) END
FROM enrollments
