-- Each update once, typed and enriched.
SELECT * FROM typed_cells WHERE update_id IS NOT NULL
