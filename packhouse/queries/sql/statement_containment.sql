WITH RECURSIVE codes AS (
    SELECT subject AS item, min(object) AS code
    FROM kb_statements WHERE predicate = 'P300' GROUP BY 1
), steps AS (
    SELECT DISTINCT subject, object FROM kb_statements
    WHERE predicate = 'P131' AND subject NOT IN (SELECT item FROM codes)
), walk(subject, item, trail) AS (
    SELECT subject, object, [subject] FROM steps
    UNION ALL
    SELECT w.subject, s.object, list_append(trail, item)
    FROM walk w JOIN steps s ON s.subject = item WHERE NOT list_contains(trail, item)
), nearest AS (
    SELECT subject, item, code, len(trail)::INT AS hops FROM walk JOIN codes USING (item)
    QUALIFY hops = min(hops) OVER (PARTITION BY subject)
)
SELECT subject, first(item ORDER BY code, item) AS subdivision, min(code) AS code,
       min(hops) AS hops, count(DISTINCT item) AS n_nearest
FROM steps LEFT JOIN nearest USING (subject) GROUP BY subject
