SELECT username, enrollments, completions FROM learner_profiles
