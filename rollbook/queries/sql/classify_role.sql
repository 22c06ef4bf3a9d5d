SELECT row_id, CASE
    WHEN title IN ('', 'nan', 'none') THEN 'Not Specified'
    WHEN regexp_matches(title, 'developer|engineer|sde|swe|programmer|coder')
        THEN 'Developer / Engineer'
    WHEN regexp_matches(title, 'security|appsec|devsec|infosec|cyber|soc analyst') THEN 'Security'
    WHEN regexp_matches(title, 'manager|director|head of|vp |vice president|team lead')
        THEN 'Manager / Director'
    WHEN regexp_matches(title, 'architect') THEN 'Architect'
    WHEN regexp_matches(title, 'platform|cloud|devops|sre|infrastructure|ops')
        THEN 'Platform / Cloud / Ops'
    WHEN regexp_matches(title, 'consultant|sales|account|presale|business development')
        THEN 'Consultant / Sales'
    WHEN regexp_matches(title, 'executive|cto|ceo|ciso|chief|president|founder')
        THEN 'Executive / C-Suite'
    WHEN regexp_matches(title, 'support|helpdesk|it ops|sysadmin') THEN 'IT Support / Ops'
    WHEN regexp_matches(title, 'analyst|data |bi |intelligence|scientist') THEN 'Data / Analytics'
    ELSE 'Other' END AS role
FROM (SELECT row_id, lower(job_title) AS title FROM clean_enrollments)
