-- Each update once, with missing-value tokens as null.
SELECT DISTINCT
    update_id, exported_at, received_at,
    CASE WHEN COLUMNS(* EXCLUDE (update_id, exported_at, received_at)) NOT IN (FROM missing_tokens)
         THEN COLUMNS(* EXCLUDE (update_id, exported_at, received_at)) END
FROM enrollment_updates
