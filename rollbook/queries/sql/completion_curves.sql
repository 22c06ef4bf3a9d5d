WITH observed AS (
    SELECT *, status = 'Completed' AND completion_date <= anchor AS finished
    FROM (SELECT *, max(enrollment_date) OVER () AS anchor FROM clean_enrollments)
    WHERE course IS NOT NULL AND enrollment_date IS NOT NULL
      AND (status != 'Completed' OR completion_date >= enrollment_date)
), timed AS (
    SELECT course, finished,
        floor(epoch(if(finished, completion_date, anchor) - enrollment_date) / 86400)::INT AS days
    FROM observed
), steps AS (
    SELECT course, step.days AS duration_days, count(*) AS at_risk,
        count(*) FILTER (timed.finished AND timed.days = step.days) AS completions
    FROM (SELECT DISTINCT course, days FROM timed WHERE finished) AS step
    JOIN timed USING (course)
    WHERE timed.days >= step.days
    GROUP BY ALL
)
SELECT *,
    1 - product(1 - completions / at_risk) OVER (PARTITION BY course ORDER BY duration_days)
        AS completed_share
FROM steps
