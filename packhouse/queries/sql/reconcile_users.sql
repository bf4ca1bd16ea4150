WITH folders AS (SELECT name FROM upload_entries WHERE isdir AND parent = '/home'),
accounts AS (SELECT username AS name FROM auth_users)
SELECT name, true AS is_valid, '' AS message FROM (FROM folders INTERSECT FROM accounts)
UNION ALL
SELECT name, false, 'no auth_user for filesys_user /home/' || name
FROM (FROM folders EXCEPT FROM accounts)
UNION ALL
SELECT name, false, 'no filesys_user for auth_user ' || name
FROM (FROM accounts EXCEPT FROM folders)
