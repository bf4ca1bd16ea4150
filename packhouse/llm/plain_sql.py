"""Reference implementations of the exact corpus queries in plain DuckDB SQL.

The statements refer to their input tables by name and are intended for small datasets.
"""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _word_ngrams_sql(table: str, word_pattern: str, ngram_size: int) -> str:
    """Build a query that returns one row per word.

    ``place`` is the word's 1-based position, and ``run`` is the n-gram of up to ``ngram_size``
    words starting there.
    """
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT * EXCLUDE (text, words), unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM (
            SELECT *, row_number() OVER () AS row_no,
                regexp_extract_all({_ascii_lower_sql("text")}, '{word_pattern}') AS words
            FROM {table}
        )
    )
"""


_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_TRIMMED_LINE_SQL = "trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))"

BENCHMARK_OVERLAP_SQL = f"""
WITH phrases AS (
    SELECT item_id, run AS phrase
    FROM ({_word_ngrams_sql("benchmark", _ALPHANUMERIC_PATTERN, 10)})
    WHERE len(run) = 10 OR place = 1
),
runs AS ({_word_ngrams_sql("documents", _ALPHANUMERIC_PATTERN, 10)}),
beginnings AS (
    SELECT doc_id, place, run[1:width] AS phrase
    FROM runs JOIN (SELECT DISTINCT len(phrase) AS width FROM phrases) ON width <= len(run)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM beginnings JOIN phrases USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
),
sizes AS (SELECT doc_id, count(*) AS n_words FROM runs GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN found USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (SELECT *, {_ascii_lower_sql(_TRIMMED_LINE_SQL)} AS key FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper
    FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_word_ngrams_sql("documents", _NON_WHITESPACE_PATTERN, 4)})
    WHERE len(run) = 4 OR place = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT partner, other FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
