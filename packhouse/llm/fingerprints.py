"""Order MinHash fingerprints, which detect edits and reorderings that word sets miss.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from packhouse.functions import ragged
from packhouse.llm import batches

_SLOT_BYTES = 4
# Outside the Unicode range, so it never occurs in real text.
_PADDING_CODE_POINT = 0x110000
# Number of ranks computed at once, kept small enough to fit in the CPU cache.
_RANKS_PER_BATCH = 1 << 16


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    kmer_length: int = 8,
    tuple_length: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add a binary Order MinHash fingerprint of the ``text`` column, with four bytes per slot.

    Each k-mer of ``kmer_length`` code points is tagged with its occurrence number. Each slot ranks
    the tagged k-mers under its own random permutation, selects the ``tuple_length`` lowest, and
    hashes them in the order they appear in the text.

    The fingerprint depends only on the text and these parameters. Texts too short for one tuple
    are padded, and null is treated as empty.
    """
    multipliers = (
        batches.mix64(np.arange(1, slots + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_fingerprints(texts: pa.Array) -> list:
        kmers, offsets = _hash_kmers(texts, kmer_length, tuple_length)
        tuples = np.array(
            [
                _select_min_kmers(
                    kmers[start : end - kmer_length + 1], multipliers, tuple_length
                )
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        hashes = np.zeros((len(texts), slots), np.uint64)
        for i in range(tuple_length):
            hashes = batches.mix64(hashes + tuples[:, :, i])
        return [
            ragged.to_binary_array(
                hashes.astype("<u4").ravel(), np.arange(len(texts) + 1) * slots
            )
        ]

    return batches.annotate_documents(
        docs, compute_fingerprints, f"`{output}` binary", text, chunk_bytes=1 << 17
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, about 0 for unrelated ones.

    This estimates the probability that the texts share ``tuple_length`` random k-mers in the same
    order.
    """
    starts = sequence(lit(1), length(left), lit(_SLOT_BYTES))
    matching_slots = F.filter(
        starts,
        lambda pos: substring(left, pos, _SLOT_BYTES)
        == substring(right, pos, _SLOT_BYTES),
    )
    return size(matching_slots) / size(starts)


def _hash_kmers(
    texts: pa.Array, kmer_length: int, min_kmers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-mer hash at each code point (upper 32 bits of a uint64) and per-text offsets."""
    min_length = kmer_length + min_kmers - 1
    padding = _PADDING_CODE_POINT.to_bytes(4, "little")
    utf32_texts = [
        text.encode("utf-32-le") + padding * (min_length - len(text))
        for text in batches.decode_utf8(texts).to_pylist()
    ]
    code_points = np.frombuffer(b"".join(utf32_texts), "<u4")
    hashes = np.zeros(len(code_points) - kmer_length + 1, np.uint32)
    for offset in range(kmer_length):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= 0x9E3779B1
    return hashes.astype(np.uint64) << 32, ragged.bounds_of(
        [len(text) // 4 for text in utf32_texts]
    )


def _select_min_kmers(
    kmers: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Select the ``count`` lowest-ranked occurrence-tagged k-mers of a text for each permutation."""
    index = np.arange(len(kmers), dtype=np.uint64)
    indexed_kmers = np.sort(kmers | index)
    hashes = indexed_kmers >> 32
    group_starts = index.copy()
    group_starts[1:] *= hashes[1:] != hashes[:-1]
    occurrence = index - np.maximum.accumulate(group_starts) + 1
    tagged_hashes = batches.mix64(occurrence << 32 | hashes).astype(np.uint32)

    selected = np.empty((len(multipliers), count), np.intp)
    step = max(1, _RANKS_PER_BATCH // len(kmers))
    for start in range(0, len(multipliers), step):
        ranks = multipliers[start : start + step, None] * tagged_hashes
        rows = np.arange(len(ranks))
        for i in range(count):
            selected[start : start + step, i] = min_indices = ranks.argmin(axis=1)
            ranks[rows, min_indices] = 0xFFFFFFFF
    return kmers[np.sort(indexed_kmers[selected] & 0xFFFFFFFF, axis=1)]
