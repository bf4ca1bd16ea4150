"""Check each corpus query against brute-force results on realistic, edge-case and empty tables."""

import itertools
import zlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from packhouse.llm import plain_sql, queries
from tests.llm import corpus, plain
from tests.support import collect_rows


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return data_dir
    texts = corpus.make_edge_case_texts() if request.param == "odd" else []
    return corpus.write_corpus(tmp_path_factory.mktemp(request.param), texts)


@pytest.fixture(scope="module")
def docs(folder):
    return corpus.read_rows(folder, "documents", "doc_id", "text")


def result(query, spark, folder):
    df = query(spark, folder)
    return collect_rows(df, *df.columns)


def run_reference_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return sorted(connection.sql(sql).fetchall())


def test_predicted_languages(spark, folder, docs, data_dir):
    rows = result(queries.predicted_languages, spark, folder)
    true_langs = dict(corpus.read_rows(folder, "documents", "doc_id", "lang"))
    for (doc_id, text), (actual_id, held_out, lang, score, accepted) in zip(
        docs, rows, strict=True
    ):
        assert (actual_id, held_out) == (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
        )
        if any(map(str.isalpha, text or "")):
            assert lang in true_langs.values() and 0 < score <= 1
        else:
            assert (lang, score, accepted) == ("und", 0, False)
    if folder == data_dir:
        holdout_correct = [
            lang == true_langs[doc_id]
            for doc_id, held_out, lang, *_ in rows
            if held_out
        ]
        assert sum(holdout_correct) >= 0.98 * len(holdout_correct)


def test_personal_data_spans(spark, folder, docs):
    rows = result(queries.personal_data_spans, spark, folder)
    for (doc_id, text), (*row, all_spans) in zip(docs, rows, strict=True):
        spans = plain.find_high_confidence_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row == [doc_id, *counts, plain.sha256(",".join(serialized_spans))]
        assert [
            span for span in all_spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_benchmark_overlap(spark, folder, docs):
    items = corpus.read_rows(folder, "benchmark", "item_id", "text")
    rows = result(queries.benchmark_overlap, spark, folder)
    assert rows == run_reference_sql(plain_sql.BENCHMARK_OVERLAP_SQL, folder)
    assert rows == [
        (
            doc_id,
            len(plain.words(text)),
            len(hit_positions),
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for (doc_id, text), (hit_positions, item_ids) in zip(
            docs, plain.find_benchmark_matches(docs, items, 10)
        )
    ]


def test_packed_pieces(spark, folder, docs):
    rows = result(queries.packed_pieces, spark, folder)
    expected = []
    for doc_id, text in docs:
        ids = plain.token_ids(text) + [1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    plain.crc32(piece_tokens),
                )
            )
    assert [row[:5] for row in rows] == expected

    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted((row[5], row[6], row[3]) for row in rows):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 4096
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 4096 + 2


def test_token_file_contents(spark, folder, docs):
    all_ids = [plain.token_ids(text) + [2] for _, text in docs]
    starts = itertools.accumulate(map(len, all_ids), initial=0)
    assert result(queries.token_file_contents, spark, folder) == [
        (doc_id, start, len(ids), plain.crc32(ids))
        for (doc_id, _), start, ids in zip(docs, starts, all_ids)
    ]


def test_deduplicated_lines(spark, folder, docs):
    rows = result(queries.deduplicated_lines, spark, folder)
    assert rows == run_reference_sql(plain_sql.DEDUPLICATED_LINES_SQL, folder)
    assert rows == [
        (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            plain.sha256("\n".join(kept_lines)),
        )
        for (doc_id, _), (lines, kept_lines) in zip(
            docs, plain.remove_boilerplate_lines(docs)
        )
    ]


def test_quality_scores(spark, folder, docs, data_dir):
    rows = result(queries.quality_scores, spark, folder)
    for (doc_id, text), (actual_id, weak_label, score, keep) in zip(
        docs, rows, strict=True
    ):
        assert (
            actual_id == doc_id and 0 <= weak_label <= 1 and keep == (0.5 <= score <= 1)
        )
        assert (text or "").strip() or (weak_label, score) == (0, 0)
    if folder == data_dir:
        keep_by_doc_id = {doc_id: keep for doc_id, *_, keep in rows}
        labels = corpus.read_rows(folder, "labels", "doc_id", "quality")
        for expected_label, min_recall in ((True, 0.99), (False, 0.95)):
            predictions = [
                keep_by_doc_id[doc_id]
                for doc_id, quality in labels
                if quality == expected_label
            ]
            assert predictions.count(expected_label) >= min_recall * len(predictions)


def test_near_duplicate_components(spark, folder, docs):
    rows = result(queries.near_duplicate_components, spark, folder)
    assert rows == run_reference_sql(plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL, folder)
    assert rows == plain.find_near_duplicates(docs, 4)


def test_license_labels(spark, folder, docs):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rows = result(queries.license_labels, spark, folder)
    for (doc_id, text), (*row, labels, score) in zip(docs, rows, strict=True):
        words = plain.words(text)
        label_by_position = {
            start: label
            for phrase, label in label_by_phrase.items()
            for start, ngram in enumerate(plain.make_ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        }
        position_bounds = [
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        ]
        assert row == [
            doc_id,
            len(words),
            len(label_by_position),
            *position_bounds,
            ",".join(sorted({*label_by_position.values()})),
        ]
        assert {*label_by_position.values()} <= {*labels.split(",")} and (
            0 < score <= 1
        ) == bool(labels)
