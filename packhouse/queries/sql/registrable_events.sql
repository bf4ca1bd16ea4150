-- uses: stream_file_verdicts
SELECT hash AS fhash, event_id, jurisd_osm_id, pack_id, ctype, fpath, fname,
       true AS is_valid, true AS is_open
FROM distinct_events
WHERE event_id IN (SELECT event_id FROM stream_file_verdicts WHERE is_valid)
  AND NOT EXISTS (FROM origins o WHERE o.fhash = hash)
