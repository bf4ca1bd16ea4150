"""Tests for the FM-index and benchmark passage matching against brute-force scans."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packhouse.llm import batches, decontamination
from packhouse.llm.fm_index import FMIndex, build_suffix_array
from tests.llm import corpus, plain
from tests.support import collect_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 70_000]), max_size=30),
    st.integers(1, 12),
    st.lists(st.sampled_from([1, 2, 3, 70_000, 200_000]), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(unit, repeats, pattern):
    text = unit * repeats
    expected_suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.array([*text, 0])).tolist() == expected_suffix_array

    index = FMIndex(np.array(text), sample_every=5)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    positions = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == positions


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(max_size=40), max_size=6), max_size=8),
    st.integers(1, 900),
)
def test_shards_are_independent_of_input_batching(input_batches, shard_bytes):
    all_texts = pa.array(sum(input_batches, []), pa.string())
    shards = batches.rechunk(
        [pa.array(texts, pa.string()) for texts in input_batches], shard_bytes
    )
    assert list(shards) == [
        all_texts[rows] for rows in batches.chunk_slices(all_texts, shard_bytes)
    ]


@pytest.mark.parametrize("window", [1, 10, 13])
def test_matches_window_at_any_offset_in_benchmark_item(spark, window):
    items = [
        (item_id, " ".join(f"w{item_id}x{i}" for i in range(30 + item_id)))
        for item_id in range(3)
    ]
    item_ngrams = [
        (item_id, ngram)
        for item_id, text in items
        for ngram in plain.make_ngrams(text.split(), window)
    ]
    texts = [" ".join(ngram[start:]) for _, ngram in item_ngrams for start in (0, 1)]
    matches_df = decontamination.find_benchmark_passages(
        corpus.create_documents_df(spark, enumerate(texts)),
        corpus.create_documents_df(spark, items).toDF("item_id", "text"),
        window,
    )
    expected = [
        hit for item_id, _ in item_ngrams for hit in ((window, [str(item_id)]), (0, []))
    ]
    assert [
        row[1:] for row in collect_rows(matches_df, "doc_id", "n_hit", "items")
    ] == expected


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_matches_are_independent_of_shard_size(spark, shard_bytes):
    rng = random.Random(2)

    def make_random_text(word_limit):
        return "".join(
            rng.choices(["a ", "B,", "é ", "😀\n", "d-"], k=rng.randrange(word_limit))
        )

    docs = [(doc_id, make_random_text(40)) for doc_id in range(150)]
    items = [
        (rng.choice([None, *range(12)]), make_random_text(9) + "b a d")
        for _ in range(30)
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    matches_df = decontamination.find_benchmark_passages(
        corpus.create_documents_df(spark, docs), benchmark_df, 4, shard_bytes
    )
    for row, (hit_positions, item_ids) in zip(
        collect_rows(matches_df.orderBy("doc_id")),
        plain.find_benchmark_matches(docs, items, 4),
    ):
        words = plain.words(row["text"])
        passages = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        assert plain.words(" ".join(passages)) == [
            words[position] for position in sorted(hit_positions)
        ]
        assert len(passages) == sum(
            position - 1 not in hit_positions for position in hit_positions
        )
        assert (row["n_hit"], row["items"]) == (len(hit_positions), item_ids)


def test_removes_passages_when_benchmark_spans_many_blocks(spark):
    benchmark_df = spark.range(10_000).selectExpr(
        "id AS item_id", "'What is ' || id || '?' AS text"
    )
    docs_df = corpus.create_documents_df(
        spark, [(1, "É: what IS 7, what is 9999! Fine."), (2, "what is"), (3, "7")]
    )
    cleaned_df = decontamination.remove_passages(
        decontamination.find_benchmark_passages(docs_df, benchmark_df)
    )
    assert collect_rows(cleaned_df, "doc_id", "text", "items") == [
        (1, "É: ! Fine.", ["7", "9999"]),
        (2, "what is", []),
        (3, "7", []),
    ]
