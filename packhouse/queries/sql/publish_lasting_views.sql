-- uses: union_staged_parcels, load_address_csvs
SELECT 'vw0_union1' AS view_name, gid_prefix AS origin_id, gid, street, num AS house_number,
       geom_hex, NULL::DOUBLE AS x, NULL::DOUBLE AS y
FROM union_staged_parcels
UNION ALL
SELECT 'addresses', origin_id, gid, street, house_number, NULL, x, y
FROM load_address_csvs WHERE status = 'ok'
