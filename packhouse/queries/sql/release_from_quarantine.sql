SELECT id AS origin_id, stored_at + to_hours(180 * 24) AS embargo_end,
       CASE WHEN is_valid IS NOT TRUE THEN 'invalid'
            WHEN content IS NULL OR sha256(content) <> fhash THEN 'no_intact_copy'
            WHEN embargo_end > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'embargo'
            ELSE 'release' END AS decision
FROM origins LEFT JOIN store_files ON name = fhash || '.' || fmeta.ext
WHERE is_open
