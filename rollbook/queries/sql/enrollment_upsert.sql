SELECT 'master' AS origin, row_id AS source_id, 0::BIGINT AS replaced, * EXCLUDE (row_id)
FROM master_cells ANTI JOIN winning_updates USING (username, course)
UNION ALL
SELECT
    'update',
    update_id,
    (SELECT count(*) FROM master_cells AS kept
     WHERE kept.username = update_cells.username AND kept.course = update_cells.course),
    * EXCLUDE (update_id, exported_at, received_at)
FROM update_cells SEMI JOIN winning_updates USING (update_id)
