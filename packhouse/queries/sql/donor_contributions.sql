-- uses: load_donors
SELECT donor_id, legal_name, count(DISTINCT p.pack_id) AS n_packs,
       min(accepted_date) AS first_accepted, count(o.id) AS n_origins,
       coalesce(sum(fmeta.size), 0)::BIGINT AS n_bytes,
       count(DISTINCT jurisd_osm_id) AS n_jurisdictions,
       rank() OVER (ORDER BY n_bytes DESC) AS byte_rank
FROM donated_packs p
LEFT JOIN load_donors USING (donor_id)
LEFT JOIN origins o ON o.pack_id = p.pack_id AND o.is_valid
WHERE donor_id IS NOT NULL
GROUP BY donor_id, legal_name
