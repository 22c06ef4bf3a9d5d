-- Master rows (with a row_id) and updates (with an update_id), typed and enriched.
WITH cells AS (
    FROM master_cells UNION ALL BY NAME FROM update_cells
), stripped AS (
    SELECT *, regexp_replace(
        COLUMNS('^(branch|company|email|job_title|status|progress|mobile|last_access|.*_date)$'),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS 'bare_\1'
    FROM cells
), timed AS (
    SELECT *,
        CASE WHEN left(COLUMNS('bare_(last_access|.*_date)'), 4) BETWEEN '1678' AND '2261'
              AND regexp_full_match(COLUMNS('bare_(last_access|.*_date)'),
                                    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN try_cast(COLUMNS('bare_(last_access|.*_date)') AS TIMESTAMP) END AS 'valid_\1',
        CASE WHEN regexp_full_match(bare_progress, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(bare_progress AS DOUBLE) END AS number,
        lower(split_part(email, '@', 2)) AS domain
    FROM stripped
)
SELECT
    row_id, update_id, exported_at, received_at, username,
    coalesce(bare_branch, 'Unspecified') AS branch,
    company, email, first_name,
    coalesce(bare_job_title, '') AS job_title,
    last_name, sfdc_type,
    valid_last_access AS last_access,
    course,
    valid_completion_date AS completion_date,
    valid_enrollment_date AS enrollment_date,
    coalesce(bare_status, '') AS status,
    final_score,
    CASE WHEN isfinite(number) THEN number ELSE 0 END AS progress,
    upper(coalesce(bare_mobile, 'No')) AS mobile,
    user_status,
    coalesce(ends_with(lower(bare_email), '@corp.example'), false) AS is_internal,
    CASE WHEN bare_company NOT IN ('', 'nan', 'None') THEN bare_company
         WHEN email IS NULL OR domain IN (FROM consumer_domains) THEN ''
         ELSE domain END AS company_enriched,
    coalesce(isfinite(number), false) AS has_valid_progress
FROM timed
