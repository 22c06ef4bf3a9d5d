SELECT row_id, CASE
    WHEN regexp_matches(mailbox, 'ce\.|ceteam|customer\.eng') THEN 'CE Team'
    WHEN regexp_matches(mailbox, 'cs\.|customer\.success|\.csm|custsucc') THEN 'Customer Success'
    WHEN regexp_matches(mailbox, 'finance|legal|hr\.|people\.|recruit|talent|ga\.') THEN 'G&A'
    WHEN regexp_matches(mailbox, 'marketing|mktg|content\.|demand') THEN 'Marketing'
    WHEN regexp_matches(mailbox, 'product\.|p&t|\.pt\.|engineering|eng\.|r&d') THEN 'P&T'
    WHEN regexp_matches(mailbox, 'sales|\.ae\.|sdr|bdr|revenue|account\.exec') THEN 'Sales'
    ELSE 'Internal' END AS department
FROM (SELECT *, lower(split_part(email, '@', 1)) AS mailbox FROM clean_enrollments)
WHERE is_internal
