SELECT name AS username, '/home/' || name AS home,
       '/home/' || name || CASE WHEN '/home/' || name IN (
           SELECT parent FROM upload_entries WHERE isdir AND name = '_inbox'
       ) THEN '/_inbox' ELSE '' END AS root
FROM upload_entries
WHERE isdir AND parent = '/home' AND name = lower(name)
