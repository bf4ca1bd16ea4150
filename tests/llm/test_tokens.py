"""Tests for tokenization, token files and sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from packhouse.llm import packing, simple8b, token_files, tokens
from tests.llm import corpus, plain
from tests.support import collect_rows

WORD_TOKENIZER_FILE = tokens.resolve_tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_tokenization_matches_full_text_tokenization(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 10_000)
    rng = random.Random(3)
    fragments = [
        *"abSTÉßÿİΣ漢😀12''..,!<|>     \t\n\x1c\x85",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(900)]
    tokenized_df = tokens.with_token_ids(
        corpus.create_documents_df(spark, enumerate(texts)),
        tokens.resolve_tokenizer_path(name),
        9,
    )
    expected = [
        plain.encode_token_ids(plain.token_ids(text, name) + [9]) for text in texts
    ]
    assert collect_rows(tokenized_df, "doc_id", "ids") == list(enumerate(expected))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8))
def test_simple8b_round_trips_arbitrary_ids(segment_specs):
    rng = np.random.default_rng(len(segment_specs))
    segments = [rng.integers(0, 1 << bits, count) for bits, count in segment_specs]
    ids = np.concatenate([[simple8b.ESCAPE] * len(segments), *segments]).astype(
        np.uint32
    )
    assert simple8b.decode(*simple8b.encode(ids), len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("selector", range(13))
def test_simple8b_packs_maximum_ids_per_word(selector):
    max_id = min((1 << simple8b.WIDTHS[selector]) - 1, simple8b.ESCAPE - 1)
    words, _ = simple8b.encode(np.full(simple8b.COUNTS[selector], max_id, np.uint32))
    assert (words >> 60).tolist() == [selector]


def test_small_shards_round_trip_in_order_with_checksum_validation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 3_000)
    docs = [
        (doc_id, corpus.generate_text(doc_id, 20 * doc_id))
        for doc_id in [*range(30), 29]
    ]
    docs_df = corpus.create_documents_df(spark, [*docs[::-1], (None, "has no place")])
    token_files.write_token_files(
        docs_df, tmp_path, WORD_TOKENIZER_FILE, end_id=2, shard_tokens=1_500
    )
    shards = sorted((tmp_path / "shards").iterdir())
    (tmp_path / "shards/left-by-a-lost-task.s8b").write_bytes(shards[0].read_bytes())

    all_ids = [plain.token_ids(text) + [2] for _, text in docs]
    rows = collect_rows(
        token_files.read_token_files(spark, tmp_path), "start", "doc_id", "ids"
    )
    assert len(shards) > 6
    assert [row[1:] for row in rows] == [
        (doc[0], plain.encode_token_ids(ids)) for doc, ids in zip(docs, all_ids)
    ]
    with shards[0].open("rb") as stream:
        assert (
            token_files.ShardReader(stream).ids(50, 90).tolist()
            == sum(all_ids, [])[50:90]
        )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, tmp_path, WORD_TOKENIZER_FILE, end_id=2)

    # Corrupt the first 64-bit word to trigger a checksum failure.
    shards[0].write_bytes(bytes(8) + shards[0].read_bytes()[8:])
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, tmp_path).count()


def pack_lengths_into_sequences(spark, lengths, capacity):
    pieces_df = spark.createDataFrame(
        [(length, None, "mine") for length in lengths],
        "length int, doc_id long, size string",
    )
    lengths_by_sequence = defaultdict(list)
    assignments = collect_rows(
        packing.assign_best_fit(pieces_df, capacity),
        "sequence_id",
        "offset",
        "length",
        "size",
    )
    for sequence_id, offset, length, size in assignments:
        assert (
            offset == sum(lengths_by_sequence[sequence_id]) <= capacity - length
            and size == "mine"
        )
        lengths_by_sequence[sequence_id].append(length)
    assert sorted(row[2] for row in assignments) == sorted(lengths)
    return sorted(lengths_by_sequence.values())


def test_assigns_each_piece_to_best_fitting_sequence(spark):
    packed = pack_lengths_into_sequences(
        spark, [90, 80, 70, 60, 51, 20, 20, 20, 5], 100
    )
    assert packed == [[51], [60, 20], [70, 20], [80, 20], [90, 5]]


def test_packs_many_equal_length_pieces_into_fewest_sequences(spark):
    assert len(pack_lengths_into_sequences(spark, [1] * 5_000 + [34] * 400, 100)) == 200


def test_batched_packing_is_no_worse_than_sequential_best_fit(spark):
    lengths = random.Random(8).choices(range(1_000, 2_000), k=3_000)
    assert len(
        pack_lengths_into_sequences(spark, lengths, 4096)
    ) <= plain.count_best_fit_sequences(lengths, 4096)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_lengths_into_sequences(spark, [5, length], 100)


def test_pack_sequences_concatenates_piece_token_ids(spark):
    docs = [
        (1, plain.encode_token_ids(range(11))),
        (2, plain.encode_token_ids([20] * 5)),
        (3, None),
    ]
    sequences_df = packing.pack_sequences(
        spark.createDataFrame(docs, "doc_id long, ids binary"), 8
    )
    assert collect_rows(sequences_df, "doc_ids", "lengths", "ids") == [
        ([1], [8], plain.encode_token_ids(range(8))),
        ([2, 1], [5, 3], plain.encode_token_ids([20] * 5 + [8, 9, 10])),
    ]
