SELECT window_name, 1 AS insight, company, users::DOUBLE AS figure, enrollments,
    format('{} has the most learners: {:,}, with {:,} enrollments.', company, users, enrollments)
        AS sentence
FROM company_report WHERE board = 'by_users' AND rank = 1
UNION ALL
SELECT window_name, 2, company, rate, enrollments,
    format('{} has the best completion rate: {:.1f}% of {:,} enrollments.',
           company, rate, enrollments)
FROM company_report WHERE board = 'by_rate' AND rank = 1
UNION ALL
SELECT window_name, 3, NULL, top_five_share, NULL,
    format('The five largest companies hold {:.1f}% of all company enrollments.', top_five_share)
FROM company_concentration
UNION ALL
SELECT window_name, 4, company, intensity, NULL,
    format('{} takes the most courses: {:.1f} per learner.', company, intensity)
FROM company_report WHERE board = 'by_intensity' AND rank = 1
