-- uses: discover_pack_folders
SELECT f.*, donor_id, user_resp, accepted_date
FROM discover_pack_folders f JOIN donated_packs p ON p.pack_id = f.pack_id
