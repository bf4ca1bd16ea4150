-- uses: delivered_files, read_manifests
WITH lines AS (
    SELECT * FROM read_manifests
    QUALIFY row_number() OVER (PARTITION BY refpath, file ORDER BY hash, hashtype) = 1
), checked AS (
    SELECT f.*, l.hash, l.hashtype,
           u.username IS NOT NULL AND p.user_resp IS NOT DISTINCT FROM f.username AS is_authorized
    FROM delivered_files f
    LEFT JOIN lines l ON l.refpath = f.fpath AND l.file = f.fname
    LEFT JOIN auth_users u ON u.username = f.username
    LEFT JOIN donated_packs p ON p.pack_id = f.pack_id
), judged AS (
    SELECT *, concat(is_valid_err, CASE
        WHEN NOT is_authorized THEN '#ER03: user not authorized or not select for this pack; '
        WHEN hash IS NULL THEN '#ER04: hash not generated; ' END) AS errors
    FROM checked
)
SELECT fpath, fname, username, jurisdiction_osmid, pack_id, ctype, fid, errors = '' AS is_valid,
       if(is_authorized, hash, NULL) AS hash, if(is_authorized, hashtype, NULL) AS hashtype,
       nullif(errors, '') AS is_valid_err
FROM judged
