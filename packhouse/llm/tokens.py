"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from packhouse.functions import ragged
from packhouse.llm import batches

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2 << 20

_MEMO_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 15
_PUNCTUATED_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
_PROBE = f" It's a Test,\tof  2 LINES.\r\n\nand\x0bmore\x0c. Été?! 10 20 all{string.punctuation} "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an executor-side function that encodes texts as flat token ids and per-text offsets.

    Each text is terminated by ``end_id``; no other special tokens are added. The tokenizer file
    is read on the driver.
    """
    # Workers reuse a broadcast value across tasks, so the encoder's word cache is reused too.
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        return terminated_ids, offsets + np.arange(len(offsets))

    return encode


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Add an ``ids`` column: the text's token ids followed by ``end_id``, as little-endian uint32.

    A null or empty text yields only ``end_id``.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_path, end_id)
    return batches.annotate_documents(
        docs,
        lambda texts: [ragged.to_binary_array(*encode(texts))],
        "ids binary",
        chunk_bytes=CHUNK_BYTES,
    )


class _CachingEncoder:
    """Tokenizes each distinct word once and keeps the results in a size-limited cache.

    This is only valid for tokenizers that lowercase, drop whitespace and split letters from
    punctuation. If a probe string shows otherwise, it falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: list[tuple[pa.Array, pa.Array]] = []
        expected_ids = self.tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self.is_by_word = (
            self._encode_by_word(pa.array([_PROBE]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self.is_by_word:
            return self._encode_by_word(texts)
        ids = self._encode_new(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = batches.split_words(texts, batches.WHITESPACE, lower=False)
        vocabulary = batches.decode_utf8(words.vocabulary)
        # Split off trailing punctuation so "Word," and "word." reuse the cache entry for "word".
        letters, punctuation = pc.extract_regex(vocabulary, _PUNCTUATED_WORD).flatten()
        parts = [
            pc.coalesce(pc.utf8_lower(letters), vocabulary),
            punctuation.fill_null(""),
        ]
        dict_encoded = (
            pa.concat_arrays(parts).cast(pa.large_binary()).dictionary_encode()
        )
        interleaved_indices = dict_encoded.indices.to_numpy().reshape(2, -1).T.ravel()
        part_ids = self._look_up(dict_encoded.dictionary).take(interleaved_indices)
        ids = ragged.to_list_array(
            part_ids.flatten(), part_ids.offsets.to_numpy()[::2]
        ).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        cached_words = pa.chunked_array(
            [words for words, _ in self.memo], pa.large_binary()
        )
        vocab_indices = pc.index_in(cached_words, vocabulary).combine_chunks()
        is_hit = vocab_indices.is_valid()
        hit_indices = vocab_indices.drop_null().to_numpy()
        cached_ids, start = [], 0
        for _, ids in self.memo:
            cached_ids.append(ids.filter(is_hit[start : start + len(ids)]))
            start += len(ids)

        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encode_new(new_words)
        new_cache = [*self.memo, (new_words, new_ids)]
        if (
            len(miss_indices)
            and sum(words.nbytes + ids.nbytes for words, ids in new_cache)
            <= _MEMO_BYTES
        ):
            self.memo = new_cache
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids, new_ids]).take(order)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        strings = batches.decode_utf8(words).to_numpy(zero_copy_only=False)
        ids, counts = [], np.zeros(len(words), np.int64)
        for chunk in batches.chunk_slices(words, _BYTES_PER_CALL):
            encoded = self.tokenizer.encode(
                strings[chunk].tolist(), is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            word_indices = np.array(encoded.word_ids, np.intp)
            counts[chunk] = np.bincount(
                word_indices, minlength=chunk.stop - chunk.start
            )
        return ragged.to_list_array(np.array(ids, np.uint32), ragged.bounds_of(counts))
