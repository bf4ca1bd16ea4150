-- uses: pack_contents
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY pack_id) AS n FROM pack_contents)
SELECT a.pack_id AS pack_a, b.pack_id AS pack_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.hash = b.hash AND a.pack_id < b.pack_id
GROUP BY a.pack_id, b.pack_id, a.n, b.n
HAVING n_shared >= 3 AND 5 * n_shared >= 3 * (a.n + b.n - n_shared)
