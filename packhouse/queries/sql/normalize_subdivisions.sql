-- uses: subdivision_candidates
SELECT * FROM subdivision_candidates WHERE download_id IS NOT NULL
