"""Benchmark decontamination: find benchmark text in training documents with per-shard FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packhouse.functions import ragged
from packhouse.llm import batches, columns
from packhouse.llm.fm_index import FMIndex
from packhouse.runtime import ScratchTable
from packhouse.sources import filesystem

CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>
"""

# Symbol 0 is the index's end sentinel. Symbol 1 separates documents, so no match can span two.
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    in ``benchmark`` (``item_id``, ``text``) is split into overlapping n-grams of ``window`` words.
    A shorter item is a single n-gram, and items with null text or no words are ignored. ``n_hit``
    counts the document's words covered by any matching n-gram, and ``spans`` holds the contiguous
    ranges of those words as code point offsets. ``items`` holds the distinct non-null ids of the
    matching items, sorted as strings.

    Documents are not shuffled. Each task indexes up to ``shard_bytes`` of text at a time, or one
    longer document, and streams the benchmark against the index in batches, so neither dataset has
    to fit in memory. Larger shards use more memory but scan the benchmark fewer times.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    directory = filesystem.locate(
        docs.sparkSession, ScratchTable(items.hint("rebalance")).folder
    )
    files = [
        f"{directory}/{name}"
        for name in filesystem.names_in(directory)
        if name.startswith("part-")
    ]

    def search_shard(texts: pa.Array) -> list:
        shard = _Shard(texts)
        for batch in _read_batches(files):
            shard.mark(batch, window)
        return shard.findings()

    return batches.annotate_documents(
        docs, search_shard, CONTAMINATION_SCHEMA, chunk_bytes=shard_bytes
    )


def remove_passages(annotated_docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_benchmark_passages`` from each ``text``."""
    cleaned_text = columns.replace_spans(col("text"), col("spans"), lambda _: lit(""))
    return annotated_docs.withColumn("text", cleaned_text)


def _read_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    for path in files:
        with filesystem.open_file(path) as stream:
            for batch in pq.ParquetFile(stream).iter_batches(4096, use_threads=False):
                yield from (batch[rows] for rows in batches.chunk_slices(batch["text"]))


class _Shard:
    """An indexed chunk of documents and the benchmark matches accumulated for it."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = words = batches.split_words(texts, batches.NON_ALPHANUMERIC)
        symbols = np.insert(
            words.codes + _FIRST_WORD, words.bounds[1:], _BETWEEN_DOCUMENTS
        )
        self.index = FMIndex(symbols)
        self.first_symbols = words.bounds + np.arange(len(words.bounds))
        # Length of the longest matching n-gram that starts at each word.
        self.longest = np.zeros(len(words.codes), np.int64)
        self.items = [set() for _ in range(len(texts))]

    def mark(self, batch: pa.RecordBatch, window: int) -> None:
        """Record every occurrence of the n-grams in a batch of benchmark items."""
        query = batches.split_words(batch["text"], batches.NON_ALPHANUMERIC)
        query_codes = (
            pc.index_in(self.words.vocabulary, query.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        shared_codes = np.flatnonzero(query_codes >= 0)
        symbols = np.zeros(len(query.vocabulary), np.int64)
        symbols[query_codes[shared_codes]] = shared_codes + _FIRST_WORD
        symbols = symbols[query.codes]

        starts, lengths, _ = query.windows(window)
        is_candidate = (lengths < window) | self._has_seed(symbols, starts, window)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        first_rows, n_rows = self.index.search(symbols, starts, lengths)
        matched = np.flatnonzero(n_rows)
        # Deduplicate so that an n-gram shared by several items is located only once.
        matches = np.array([first_rows[matched], n_rows[matched], lengths[matched]])
        (first_rows, n_rows, lengths), match_to_ngram = np.unique(
            matches, axis=1, return_inverse=True
        )

        positions = self.index.locate(ragged.concat_ranges(first_rows, n_rows))
        ngram_indices = np.repeat(np.arange(len(n_rows)), n_rows)
        doc_indices = np.searchsorted(self.first_symbols, positions, "right") - 1
        np.maximum.at(self.longest, positions - doc_indices, lengths[ngram_indices])

        item_ids = batch["item_id"].take(
            np.searchsorted(query.bounds, starts[matched], "right") - 1
        )
        items_by_ngram = [set() for _ in n_rows]
        for ngram_idx, item_id in zip(match_to_ngram.ravel(), item_ids.to_pylist()):
            items_by_ngram[ngram_idx].add(item_id)
        pairs = np.unique(ngram_indices * len(self.texts) + doc_indices)
        for ngram_idx, doc_idx in zip(*np.divmod(pairs, len(self.texts))):
            self.items[doc_idx] |= items_by_ngram[ngram_idx]

    def _has_seed(
        self, symbols: np.ndarray, starts: np.ndarray, window: int
    ) -> np.ndarray:
        """Return whether each window's seed occurs in the shard, a prerequisite for a full match.

        Seeds are short n-grams spaced so that every window contains one. Few seeds match, so a
        single search can prune several windows.
        """
        length = max(1, 2 * window // 5)
        stride = window - length + 1
        seeds = np.arange(0, len(symbols) - length + 1, stride)
        _, n_rows = self.index.search(symbols, seeds, np.full(len(seeds), length))
        return np.append(n_rows, 0).take(-(-starts // stride), mode="clip") > 0

    def findings(self) -> list:
        """Return the ``CONTAMINATION_SCHEMA`` columns, merging overlapping or adjacent matches."""
        words = self.words
        starts = np.flatnonzero(self.longest)
        max_ends = np.maximum.accumulate(starts + self.longest[starts])
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        is_span_start = is_boundary[:-1]
        is_span_end = is_boundary[1:]
        starts = starts[is_span_start]
        ends = max_ends[is_span_end]
        doc_indices = doc_indices[is_span_start]

        data, text_offsets = ragged.to_byte_buffer(self.texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        offsets = np.array(
            [words.starts[starts], words.ends[ends - 1], text_offsets[doc_indices]]
        )
        span_starts, span_ends, doc_starts = offsets - np.searchsorted(
            continuation_bytes, offsets
        )
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )

        bounds = np.searchsorted(doc_indices, np.arange(len(self.texts) + 1))
        return [
            words.counts,
            ragged.segment_sum(ends - starts, bounds, np.int64),
            [sorted(ids - {None}) for ids in self.items],
            ragged.to_list_array(spans, bounds),
        ]
