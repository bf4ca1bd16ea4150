-- uses: new_subdivisions
SELECT *, false AS is_new FROM jurisdictions
UNION ALL BY NAME
SELECT * EXCLUDE (is_downloaded) FROM new_subdivisions WHERE is_downloaded
