-- uses: distinct_events
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS day, jurisd_base_id, count(*) AS n_uploads,
       coalesce(sum(size), 0)::BIGINT AS n_bytes, count(*) - count(hash) AS n_unhashed,
       count(*) FILTER (received_at > uploaded_at + INTERVAL 1 HOUR) AS n_late
FROM distinct_events LEFT JOIN jurisdictions ON osm_id = jurisd_osm_id
GROUP BY ALL
