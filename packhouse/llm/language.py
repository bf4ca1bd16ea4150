"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on a bounded sample, and has a fixed size.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from packhouse.functions import ragged
from packhouse.llm import batches, training

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_MAX_SAMPLED_WORD_LENGTH = 40
_SEPARATORS = batches.NON_ALPHANUMERIC + b"0123456789"
_BATCH_SIZE = 32
_CALIBRATION_FRAGMENTS = 8_000
# Without this floor, many easy texts could meet the precision target even with guesses accepted.
_MIN_CONFIDENCE = 0.9
_LEARNING_RATE = 2.0
_FRAGMENT_WORD_COUNTS = (1, 2, 3, 5, 8, 13, 32)


@dataclass(frozen=True)
class LanguageModel:
    """Subword ``embeddings`` (dimension x bucket) and softmax ``weights`` (dimension x language).

    Logits are scaled by ``sharpness * n ** growth`` for a text of ``n`` subwords, because longer
    texts provide more evidence. Predictions with a probability below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = float("inf")

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count for each full text."""
        words = batches.split_words(texts, _SEPARATORS)
        buckets, bounds = _hash_subwords(words.vocabulary)
        codes = words.codes.astype(np.intp)
        n_subwords = ragged.segment_sum(np.diff(bounds)[codes], words.bounds).clip(1)
        # Sum the subword embeddings once per distinct word, then sum the words of each text.
        sums = [
            ragged.segment_sum(
                ragged.segment_sum(row[buckets], bounds)[codes], words.bounds
            )
            for row in self.embeddings
        ]
        return (np.array(sums) / n_subwords).T @ self.weights, n_subwords

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(logits * (self.sharpness * n_subwords**self.growth)[:, None])


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8_000,
    words_per_document: int = 64,
    steps: int = 1_500,
    precision: float = 0.95,
) -> LanguageModel:
    """Train a model on the ``text`` and non-null ``lang`` of at most ``sample_size`` documents.

    The sample is stratified equally by language. Each document contributes ``words_per_document``
    words, drawn evenly from its text and truncated to 40 characters. A fifth of the sample is held
    out to calibrate the probabilities and choose the threshold at which accepted fragments reach
    the target ``precision``. If no labelled text contains a letter, the model only predicts ``und``.
    """
    excerpts, labels = _sample_documents(docs, sample_size, words_per_document)
    languages, targets = np.unique(labels, return_inverse=True)
    if not len(languages):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, 1 << _BUCKET_BITS)), np.zeros((1, 1))
        )

    rng = np.random.default_rng(0)
    held_out = np.zeros(len(targets), bool)
    for language in range(len(languages)):
        held_out[np.flatnonzero(targets == language)[4::5]] = True

    words = batches.split_words(excerpts, _SEPARATORS)
    train_set = _sample_fragments(words, targets, ~held_out, steps * _BATCH_SIZE, rng)
    calibration_set = _sample_fragments(
        words, targets, held_out | ~held_out.any(), _CALIBRATION_FRAGMENTS, rng
    )
    weights = rng.normal(0, 0.5, (_EMBEDDING_DIM, len(languages))).astype(np.float32)
    model = LanguageModel(tuple(languages), *_train_sgd(*train_set, weights))
    return _calibrate(model, *calibration_set, precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and an ``accepted`` flag to every row.

    Only the text column is read. A text that is null or has no letters is labelled ``und`` with
    score 0 and is not accepted. Ties between languages are broken alphabetically.
    """

    def predict(texts: pa.Array) -> list:
        probs = model.probabilities(*model.logits(texts))
        is_known = _has_letter(texts) & (model.languages != (UNDETERMINED,))
        predictions = np.array(model.languages, object)[probs.argmax(axis=1)]
        scores = np.where(is_known, probs.max(axis=1), 0.0)
        is_accepted = is_known & (scores >= model.threshold)
        return [np.where(is_known, predictions, UNDETERMINED), scores, is_accepted]

    return batches.annotate_documents(
        docs, predict, "lang_pred string, score double, accepted boolean"
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word's character n-grams, and per-word bounds."""
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    words = pc.utf8_lower(batches.decode_utf8(vocabulary))
    padded = pc.binary_join_element_wise(space, words, space, empty)
    lengths = pc.utf8_length(padded).to_numpy()
    text = (
        ragged.to_byte_buffer(padded)[0].tobytes().decode() + " " * _MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)

    n_chars = int(lengths.sum())
    buckets = np.empty((n_chars, _MAX_SUBWORD_LENGTH), np.uint32)
    hashes = np.ones(n_chars, np.uint32)
    for n in range(_MAX_SUBWORD_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + code_points[n : n + n_chars]) * 0x9E3779B1
        buckets[:, n] = hashes >> (32 - _BUCKET_BITS)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_chars)
    subwords_per_word = sum((lengths - n).clip(0) for n in range(_MAX_SUBWORD_LENGTH))
    in_word = remaining_chars[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    return buckets[in_word].astype(np.intp), ragged.bounds_of(subwords_per_word)


def _sample_documents(
    docs: DataFrame, sample_size: int, n_words: int
) -> tuple[pa.Array, np.ndarray]:
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return pa.array([], pa.string()), np.array([], object)

    def extract_excerpts(texts: pa.Array) -> list:
        words = batches.split_words(texts, _SEPARATORS)
        return [
            _join_words(words, *training.sample_words_evenly(words, n_words)),
            _has_letter(texts),
        ]

    # Each document's expected rank in a random ordering of the documents in its language.
    languages, totals = map(list, zip(*counts))
    rank = (
        training.deterministic_uniform()
        * map_from_arrays(lit(languages), lit(totals))[col("lang")]
    )
    sampled_docs = labelled.withColumn("place", rank).filter(
        col("place") < sample_size / len(counts)
    )
    excerpts = batches.annotate_documents(
        sampled_docs, extract_excerpts, "text string, has_letter boolean"
    )
    sample = (
        excerpts.filter("has_letter")
        .orderBy("place", "lang")
        .limit(sample_size)
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["lang"].to_numpy()


def _join_words(
    words: batches.TokenizedTexts, indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    selected = (
        batches.decode_utf8(words.vocabulary)
        .cast(pa.string())
        .take(words.codes[indices])
    )
    selected = pc.utf8_slice_codeunits(selected, 0, _MAX_SAMPLED_WORD_LENGTH)
    return pc.binary_join(ragged.to_list_array(selected, bounds), " ")


def _sample_fragments(
    words: batches.TokenizedTexts,
    targets: np.ndarray,
    is_eligible: np.ndarray,
    n_fragments: int,
    rng: np.random.Generator,
) -> tuple[pa.Array, np.ndarray]:
    """Sample variable-length fragments and labels from eligible excerpts, balanced by language."""
    sample_weights = is_eligible / np.bincount(targets, is_eligible).clip(1)[targets]
    sources = rng.choice(
        len(targets), n_fragments, p=sample_weights / sample_weights.sum()
    )
    lengths = np.minimum(
        rng.choice(_FRAGMENT_WORD_COUNTS, n_fragments), words.counts[sources]
    )
    starts = words.bounds[sources] + rng.integers(words.counts[sources] - lengths + 1)
    texts = _join_words(
        words, ragged.concat_ranges(starts, lengths), ragged.bounds_of(lengths)
    )
    return texts, targets[sources]


def _train_sgd(
    texts: pa.Array, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with minibatch SGD, decaying the learning rate linearly to zero."""
    words = batches.split_words(texts, _SEPARATORS)
    buckets, bounds = _hash_subwords(words.vocabulary)
    n_words = words.counts
    n_subwords = np.diff(bounds)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    rows = np.arange(_BATCH_SIZE)
    minibatches = np.arange(len(targets)).reshape(-1, _BATCH_SIZE)

    for step, batch in enumerate(minibatches):
        codes = words.codes[ragged.concat_ranges(words.bounds[batch], n_words[batch])]
        subwords = buckets[ragged.concat_ranges(bounds[codes], n_subwords[codes])]
        active_buckets, columns = np.unique(subwords, return_inverse=True)
        flat_indices = (
            np.repeat(np.repeat(rows, n_words[batch]), n_subwords[codes])
            * len(active_buckets)
            + columns
        )
        counts = np.bincount(
            flat_indices, minlength=_BATCH_SIZE * len(active_buckets)
        ).astype(np.float32)
        frequencies = counts.reshape(_BATCH_SIZE, -1)
        frequencies /= frequencies.sum(axis=1, keepdims=True)

        hidden = frequencies @ embeddings[active_buckets]
        errors = _softmax(hidden @ weights)
        errors[rows, targets[batch]] -= 1
        errors *= _LEARNING_RATE * (1 - step / len(minibatches))
        embeddings[active_buckets] -= frequencies.T @ (errors @ weights.T)
        weights -= hidden.T @ errors / _BATCH_SIZE
    return np.ascontiguousarray(embeddings.T), weights


def _calibrate(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray, precision: float
) -> LanguageModel:
    """Grid-search the logit scaling to minimize held-out log loss, then set the rejection threshold."""
    raw_outputs = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        target_probs = candidate.probabilities(*raw_outputs)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-9).mean()

    grid = itertools.product(np.geomspace(0.02, 4, 16), (0.0, 0.25, 0.5))
    best_model = min(
        (replace(model, sharpness=s, growth=g) for s, g in grid), key=log_loss
    )
    probs = best_model.probabilities(*raw_outputs)
    is_correct = probs.argmax(axis=1) == targets
    threshold = training.threshold_for_precision(
        probs.max(axis=1), is_correct, precision
    )
    return replace(
        best_model, threshold=min(max(threshold, _MIN_CONFIDENCE), precision)
    )
