SELECT cohort, bucket, label, (
    SELECT count(*) FROM cohort_learners AS learner
    WHERE learner.cohort = cohort_names.cohort AND completions BETWEEN fewest AND most
) AS users
FROM cohort_names, (VALUES
    (1, '0 courses', 0, 0), (2, '1 course', 1, 1), (3, '2–3 courses', 2, 3),
    (4, '4–5 courses', 4, 5), (5, '6–10 courses', 6, 10), (6, '11+ courses', 11, 1e18)
) AS buckets(bucket, label, fewest, most)
