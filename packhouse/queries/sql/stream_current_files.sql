-- uses: distinct_events
SELECT fpath, fname, event_id, uploaded_at, size, hash,
       min(uploaded_at) OVER at_path AS first_uploaded_at, count(*) OVER at_path AS n_uploads
FROM distinct_events WINDOW at_path AS (PARTITION BY fpath, fname)
QUALIFY row_number() OVER (at_path ORDER BY uploaded_at DESC, event_id DESC) = 1
