SELECT username, job_title, company FROM learner_profiles
