WITH uploads AS (SELECT parent, name, sha256(content) AS hash FROM upload_entries WHERE NOT isdir),
found AS (
    SELECT id, count(hash) AS n_copies, min(parent || '/' || name) AS found_at
    FROM origins LEFT JOIN uploads ON hash = fhash GROUP BY id
)
SELECT id AS origin_id,
       CASE WHEN fhash IS NULL OR fmeta.fpath IS NULL THEN 'unknown'
            WHEN hash = fhash THEN 'same'
            WHEN name IS NOT NULL THEN if(hash IS NULL, 'unreadable', 'changed')
            ELSE if(n_copies > 0, 'moved', 'gone') END AS status,
       n_copies, found_at
FROM origins JOIN found USING (id) LEFT JOIN uploads ON parent = fmeta.fpath AND name = fname
