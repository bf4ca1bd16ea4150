"""Tests for near-duplicate detection, connected components, line deduplication and fingerprints."""

import random

from pyspark.sql.functions import lit

from packhouse.llm import fingerprints, line_dedup, near_dedup
from packhouse.llm.components import star_components
from packhouse.llm.minhash import MinHash
from tests.llm import corpus, plain
from tests.support import collect_rows


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_star_components_handles_chains_hubs_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(100, 400)],
        (7, 7),
        (500, 500),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = star_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )
    assert collect_rows(components_df, "*") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_finds_all_near_duplicates_in_skewed_lsh_buckets(spark):
    rng = random.Random(5)
    shared_prefix = corpus.generate_text(1, 120)
    original = corpus.generate_text(2, 150)
    # These texts share most LSH buckets, but each matches only its own edited copy.
    texts = [
        f"{shared_prefix} {corpus.generate_text(seed, rng.randrange(10, 60))}"
        for seed in range(10, 130)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[::2]]
    texts += [
        apply_random_edits(original, rng.randrange(1, 7), rng) for _ in range(150)
    ] + [texts[0]] * 200
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    # The first two are exactly at the Jaccard threshold; the last two are just below it.
    texts += [" ".join(f"w{i}" for i in range(length)) for length in (84, 104, 130)]
    rng.shuffle(texts)

    docs = list(enumerate(texts))
    groups_df = near_dedup.find_near_duplicate_groups(
        corpus.create_documents_df(spark, docs), MinHash()
    )
    assert collect_rows(groups_df, "*") == plain.find_near_duplicates(docs, 5)


def test_line_frequency_ignores_duplicate_rows_and_null_ids(spark):
    rare, frequent = "Rare line", "Frequent line"
    docs = [(1, f"{rare}\n{frequent}")] * 3
    docs += [(None, f"{rare}\n{frequent}"), (2, f"{frequent}\n{rare}")]
    docs += [(2, f"{rare}\n\n {frequent.upper()}\r"), (3, f"{frequent}\n{frequent}")]
    docs += [(0, "\n".join([frequent, "own"] * 20_000))]
    cleaned_df = line_dedup.drop_repeated_lines(
        corpus.create_documents_df(spark, docs), min_length=9, min_documents=3
    )
    expected = [
        ("\n".join(kept_lines),)
        for _, kept_lines in plain.remove_boilerplate_lines(docs, 9, 3)
    ]
    assert collect_rows(cleaned_df, "text") == sorted(expected)


def test_fingerprint_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(6)
    parts = [corpus.generate_text(seed, 150) for seed in range(10)]
    text = " ".join(parts)
    variants = [apply_random_edits(text, n_edits, rng) for n_edits in (0, 10, 100, 400)]
    variants += [
        corpus.generate_text(99, 1500, "ch ou en ai"),
        " ".join(parts[::-1]),
        " ".join(parts * 4),
    ]
    docs_df = corpus.create_documents_df(spark, enumerate(variants)).withColumn(
        "original", lit(text)
    )
    fingerprints_df = fingerprints.with_fingerprint(
        fingerprints.with_fingerprint(docs_df), "original", "other"
    )
    similarities = collect_rows(
        fingerprints_df.select(
            "doc_id", fingerprints.fingerprint_similarity("fingerprint", "other")
        ),
        "*",
    )
    identical, few_edits, some_edits, many_edits, unrelated, reordered, repeated = (
        value for _, value in similarities
    )
    assert 1 == identical >= few_edits > some_edits > many_edits > unrelated == 0
    assert reordered < 0.3 and repeated < 0.3
