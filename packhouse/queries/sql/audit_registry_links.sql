-- uses: load_donors
WITH findings AS (
    SELECT 'origin' AS entity, id, unnest([
        if(fhash IS NULL, 'no_hash', NULL),
        if(count(fhash) OVER (PARTITION BY fhash) > 1, 'hash_repeated', NULL),
        if(pack_id IN (SELECT pack_id FROM donated_packs), NULL, 'unknown_pack'),
        if(jurisd_osm_id IN (SELECT osm_id FROM jurisdictions), NULL, 'unknown_jurisdiction'),
        if(len(kx_cmds) = 4 AND id NOT IN (SELECT origin_id FROM staged_features), 'no_features', NULL)
    ]) AS problem
    FROM origins
    UNION ALL
    SELECT 'pack', pack_id, unnest([
        if(donor_id IN (SELECT donor_id FROM load_donors), NULL, 'unknown_donor'),
        if(user_resp IN (SELECT username FROM auth_users), NULL, 'unknown_user')
    ])
    FROM donated_packs
    UNION ALL
    SELECT 'layer', origin_id, unnest([
        if(origin_id IN (SELECT id FROM origins), NULL, 'unknown_origin'),
        if(count(DISTINCT gid) < count(*), 'gid_repeated', NULL)
    ])
    FROM staged_features GROUP BY origin_id
)
SELECT * FROM findings WHERE problem IS NOT NULL
