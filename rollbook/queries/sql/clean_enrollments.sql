SELECT
    * EXCLUDE (update_id, exported_at, received_at, has_valid_progress, company_enriched),
    username IS NOT NULL AND coalesce(
        max(last_access) OVER (PARTITION BY username) > TIMESTAMP '2024-05-12', false) AS is_active,
    company_enriched
FROM typed_cells
WHERE row_id IS NOT NULL
