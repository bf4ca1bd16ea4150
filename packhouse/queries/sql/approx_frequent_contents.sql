-- uses: distinct_events
SELECT hash, count(*) AS n_uploads FROM distinct_events WHERE hash IS NOT NULL
GROUP BY hash HAVING count(*) >= 0.002 * (SELECT count(hash) FROM distinct_events)
