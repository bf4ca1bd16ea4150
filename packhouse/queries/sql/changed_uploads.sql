SELECT parent, name,
       CASE WHEN o.isdir IS NULL THEN 'added' WHEN n.isdir IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.size AS old_size, n.size AS new_size,
       o.modification AS old_modification, n.modification AS new_modification,
       sha256(n.content) AS hash
FROM (FROM earlier_entries WHERE NOT isdir) o
FULL JOIN (FROM upload_entries WHERE NOT isdir) n USING (parent, name)
WHERE o.size IS DISTINCT FROM n.size OR o.modification IS DISTINCT FROM n.modification
