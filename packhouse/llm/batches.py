"""Executor-side text processing: size-bounded Arrow chunks and dictionary-encoded tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from packhouse.functions.ragged import (
    to_binary_array,
    bounds_of,
    to_byte_buffer,
    concat_ranges,
)
from packhouse.llm.columns import passthrough_columns, text_or_empty

CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Added to the size of every row, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB, unless the session already sets a limit.

    By default Spark sends 10,000 documents per batch, and both the JVM and the Python worker hold
    several buffers of that size.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def annotate_documents(
    docs: DataFrame,
    annotate_fn: Callable[[pa.Array], Sequence],
    schema: str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``annotate_fn`` to chunks of non-null texts.

    Only the text column is sent to the Python worker, and no shuffle is needed.
    """
    limit_arrow_batches(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rechunk(batches, chunk_bytes):
            columns = map(
                _to_arrow_array, annotate_fn(texts), [field.type for field in fields]
            )
            yield pa.StructArray.from_arrays(list(columns), fields=fields)
        # Python workers are reused, so release pooled memory for the tasks that run next.
        pa.default_memory_pool().release_unused()

    annotations = arrow_udf(annotate_batches, output_schema)(text_or_empty(text))
    return docs.select(
        *passthrough_columns(docs, output_schema.names), inline(array(annotations))
    )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a string or binary array into chunks of at most ``chunk_bytes``.

    A value larger than the limit gets its own chunk.
    """
    ends, start = _cumulative_bytes(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rechunk(batches: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Merge or split a stream of batches into chunks sized by ``chunk_slices``."""
    pending, n_bytes = [], 0
    for values in filter(len, batches):
        pending.append(values)
        n_bytes += _cumulative_bytes(values)[-1]
        if n_bytes > chunk_bytes:
            combined = pa.concat_arrays(pending)
            *full_chunks, remainder = (
                combined[rows] for rows in chunk_slices(combined, chunk_bytes)
            )
            pending = [remainder]
            n_bytes = _cumulative_bytes(remainder)[-1]
            yield from full_chunks
    if pending:
        yield pa.concat_arrays(pending)


def _cumulative_bytes(values: pa.Array) -> np.ndarray:
    """Return the total bytes before each index, including the per-row overhead."""
    return to_byte_buffer(values)[1] + _ROW_OVERHEAD_BYTES * np.arange(len(values) + 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    items = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, using the replacement character for invalid bytes."""
    values = values.cast(pa.large_binary())
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        decoded = [value.decode(errors="replace") for value in values.to_pylist()]
        return pa.array(decoded, pa.large_string())


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, stored as flat arrays.

    Word ``i`` is ``vocabulary[codes[i]]`` and occupies bytes ``starts[i]:ends[i]`` of the
    concatenated texts. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text offsets of all ``width``-word sliding windows.

        A non-empty text with fewer than ``width`` words produces a single, shorter window.
        """
        counts = self.counts
        n_windows = np.maximum(counts - width + 1, counts > 0)
        lengths = np.repeat(np.minimum(counts, width), n_windows)
        return concat_ranges(self.bounds[:-1], n_windows), lengths, bounds_of(n_windows)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts on ASCII ``separators``, lowercasing A-Z unless ``lower`` is false."""
    data, text_offsets = to_byte_buffer(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    # True where a byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    encoded = to_binary_array(
        np.frombuffer(word_bytes, np.uint8), bounds_of(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends
    )
