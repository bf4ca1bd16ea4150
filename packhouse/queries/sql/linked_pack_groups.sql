-- uses: pack_contents
WITH RECURSIVE links AS (
    SELECT DISTINCT a.pack_id AS a, b.pack_id AS b
    FROM pack_contents a JOIN pack_contents b USING (hash)
), reached(pack_id, other) AS (
    SELECT pack_id, pack_id FROM hash_uploads
    UNION
    SELECT pack_id, b FROM reached JOIN links ON a = other
)
SELECT pack_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY pack_id
