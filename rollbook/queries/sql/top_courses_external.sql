SELECT cohort, rank, course, completions FROM top_courses WHERE audience = 'external'
