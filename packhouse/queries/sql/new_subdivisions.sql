-- uses: subdivision_candidates
SELECT * EXCLUDE (download_id, record_no), download_id IS NOT NULL AS is_downloaded, true AS is_new
FROM subdivision_candidates ANTI JOIN jurisdictions USING (osm_id)
QUALIFY row_number() OVER (
    PARTITION BY is_downloaded, osm_id
    ORDER BY isolabel_ext, parent_abbrev, wikidata_id, name, name_en, jurisd_local_id, ddd) = 1
