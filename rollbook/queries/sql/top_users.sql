SELECT
    cohort,
    row_number() OVER (PARTITION BY cohort ORDER BY completions DESC, first_row_id)::INT AS rank,
    username,
    if(company IN ('nan', 'None'), '', company) AS company,
    if(job_title IN ('nan', 'None'), '', job_title) AS job_title,
    completions,
    enrollments
FROM cohort_learners
QUALIFY rank <= 10
