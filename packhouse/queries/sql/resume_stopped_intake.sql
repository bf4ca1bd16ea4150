-- uses: new_intake_files
SELECT DISTINCT target, hash,
       CASE WHEN s.name IS NULL THEN 'written' WHEN sha256(s.content) = hash THEN 'kept'
            ELSE 'rewritten' END AS action,
       octet_length(f.content) AS size, 1::BIGINT AS n_origins
FROM new_intake_files f LEFT JOIN store_files s ON s.name = target
