"""Word shingles and their MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from packhouse.functions import ragged
from packhouse.llm import batches


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lowercased. A document is represented as the set
    of 64-bit hashes of its ``shingle_words``-word shingles; a shorter document is a single shingle.
    Two documents are near duplicates if their Jaccard similarity is at least ``percent`` percent.
    With the defaults, a pair exactly at the threshold has a 1 in 20 million chance of sharing no
    band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows_per_band

    @property
    def min_agreement(self) -> int:
        """The number of matching signature values required for a false-negative rate below 1e-9."""
        n = self.n_hashes
        similarity = self.percent / 100
        tail_prob = 0.0
        for k in range(n):
            tail_prob += math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            if tail_prob > 1e-9:
                return k
        return n

    def with_bands(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, a 128-bit ``set_key`` hash of the shingle set, and per-band ``buckets``."""

        def compute_bands(texts: pa.Array) -> list:
            shingles, bounds = self._shingles(texts)
            set_keys = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ]
            signatures = self._minima(shingles, bounds).reshape(
                len(texts), self.bands, -1
            )
            buckets = batches.mix64(np.arange(self.bands, dtype=np.uint64))
            for row in range(self.rows_per_band):
                buckets = batches.mix64(buckets + signatures[:, :, row])
            return [
                np.diff(bounds),
                set_keys,
                _matrix_to_list_array(buckets.view(np.int64)),
            ]

        schema = "n_shingles long, set_key binary, buckets array<long>"
        return batches.annotate_documents(
            docs, compute_bands, schema, chunk_bytes=1 << 18
        )

    def with_sets(self, docs: DataFrame) -> DataFrame:
        """Add the ``signature`` and the full set of ``shingles``."""

        def compute_sets(texts: pa.Array) -> list:
            shingles, bounds = self._shingles(texts)
            signatures = self._minima(shingles, bounds).view(np.int32)
            return [
                _matrix_to_list_array(signatures),
                ragged.to_list_array(shingles.view(np.int64), bounds),
            ]

        schema = "signature array<int>, shingles array<long>"
        return batches.annotate_documents(
            docs, compute_sets, schema, chunk_bytes=1 << 18
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and per-text bounds."""
        words = batches.split_words(texts, batches.WHITESPACE)
        word_hashes = batches.hash_values(words.vocabulary)[words.codes]
        starts, lengths, bounds = words.windows(self.shingle_words)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            next_hashes = word_hashes.take(starts + offset, mode="clip") * (
                offset < lengths
            )
            shingles = batches.mix64(shingles + next_hashes)

        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, bounds)

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature, using the universal multiply-add-shift hash family."""
        coefficients = batches.mix64(
            np.arange(1, 2 * self.n_hashes + 1, dtype=np.uint64)
        )
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        signatures = np.zeros((len(bounds) - 1, self.n_hashes), np.uint32)
        for i, (multiplier, addend) in enumerate(coefficients.reshape(-1, 2)):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            signatures[non_empty, i] = np.minimum.reduceat(hashed, starts) >> 32
        return signatures


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return ragged.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
