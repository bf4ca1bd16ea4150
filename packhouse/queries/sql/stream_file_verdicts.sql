-- uses: distinct_events
WITH judged AS (
    SELECT e.*,
        u.username IS NOT NULL AND user_resp IS NOT DISTINCT FROM e.username AS is_authorized,
        concat(
            CASE WHEN ext NOT IN (
                'zip', 'gz', 'rar', 'geojson', 'json', 'csv', 'dwg', 'pdf', 'pbf', 'kmz'
            ) OR NOT regexp_matches(fname, '\.[A-Za-z]+$')
                 THEN '#ER01: file extension unknown; ' END,
            CASE WHEN NOT is_authorized
                 THEN '#ER03: user not authorized or not select for this pack; '
                 WHEN hash IS NULL THEN '#ER04: hash not generated; ' END
        ) AS errors
    FROM distinct_events e
    LEFT JOIN auth_users u ON u.username = e.username LEFT JOIN donated_packs USING (pack_id)
)
SELECT event_id, username, if(is_authorized, hash, NULL) AS hash, errors = '' AS is_valid,
       nullif(errors, '') AS is_valid_err
FROM judged
