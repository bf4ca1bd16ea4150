SELECT count(*) FILTER (is_valid) AS n_open_valid, count(*) FILTER (NOT is_valid) AS n_open_invalid
FROM origins WHERE is_open
