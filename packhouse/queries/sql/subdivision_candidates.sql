-- uses: read_subdivision_csvs, subdivisions_from_statements
-- Rows from statements have no download_id.
WITH feed AS (
    SELECT *, try_cast(regexp_extract(item, '^http://kb\.example/entity/Q([0-9]+)$', 1) AS BIGINT)
        AS number, regexp_replace(code, '^[A-Z]{2}-', '') AS short_code
    FROM (
        FROM read_subdivision_csvs WHERE status = 'ok'
        UNION ALL BY NAME FROM subdivisions_from_statements
    )
), parents AS (
    SELECT * FROM jurisdictions WHERE admin_level = 2
    QUALIFY osm_id = min(osm_id) OVER (PARTITION BY abbrev)
)
SELECT download_id, record_no, coalesce(osmid_min, -number) AS osm_id, p.jurisd_base_id,
       coalesce(try_cast(regexp_extract(local_id, '^[0-9]+$') AS BIGINT), number)
           AS jurisd_local_id,
       coalesce(label_es, label_en) AS name, p.abbrev AS parent_abbrev, short_code AS abbrev,
       number AS wikidata_id, lower(short_code) AS lexlabel, code AS isolabel_ext,
       try_cast(regexp_extract(replace(ldc, '+', ''), '^[0-9]+$') AS INT) AS ddd,
       4 AS admin_level, p.osm_id AS parent_id, label_en AS name_en
FROM feed JOIN parents p ON p.abbrev = country
WHERE number IS NOT NULL
