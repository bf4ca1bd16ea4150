"""A weakly supervised document quality classifier that needs no labeled data.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization estimates
their accuracies from their agreement (Dawid and Skene, 1979). The resulting soft labels train a
linear scorer on hashed words and word shapes, which also covers documents on which every labeling
function abstains.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packhouse.functions import ragged
from packhouse.llm import batches, training

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabelingFunction(NamedTuple):
    """A heuristic that votes based on the fraction of a text's words with the flag ``trait``.

    It votes ``GOOD`` at or beyond the ``good`` threshold and ``BAD`` at or beyond ``bad``. It
    abstains between the two, and on texts shorter than ``min_words``. Most target one ``defect``.
    """

    trait: str
    good: float
    bad: float
    min_words: int
    defect: str | None = None


LABELING_FUNCTIONS = (
    LabelingFunction("plain", good=0.85, bad=0.7, min_words=5),
    LabelingFunction("short", good=0.12, bad=0.04, min_words=40),
    LabelingFunction("shouted", good=0.1, bad=0.25, min_words=5, defect="shouting"),
    LabelingFunction("letterless", good=0.1, bad=0.25, min_words=10, defect="listing"),
    LabelingFunction("symbolic", good=0.05, bad=0.15, min_words=8),
    LabelingFunction("overpunctuated", good=0.05, bad=0.2, min_words=5, defect="noise"),
    LabelingFunction(
        "repeats_word", good=0.08, bad=0.25, min_words=10, defect="repetition"
    ),
    LabelingFunction(
        "repeats_pair", good=0.08, bad=0.25, min_words=10, defect="repetition"
    ),
)
CLASSES = ("good", *dict.fromkeys(lf.defect for lf in LABELING_FUNCTIONS if lf.defect))

# Flags that depend only on the word itself; the repetition flags depend on the preceding words.
# Caseless scripts often have no spaces either, so their "words" always count as plain and short.
_WORD_FLAG_PATTERNS = {
    "plain": r"^[\p{Pi}\p{Ps}\"'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pf}\p{Pe}\"']?[.,;:!?]?$|\p{Lo}{2}",
    "short": r"^\pL{1,3}[.,]?$|\p{Lo}{2}",
    "shouted": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "letterless": r"^\PL+$",
    "symbolic": r"[\pS#%&*\\_{}]",
    "overpunctuated": r"[\pS#%&*!?]{2}",
    "capitalized": r"^\p{Lu}",
    "numeric": r"\pN",
    "ends_sentence": r"[.!?]$",
}
_WORD_FLAGS = (*_WORD_FLAG_PATTERNS, "repeats_word", "repeats_pair")
_MIN_TARGET_ACCURACY = 0.9
_BIGRAM_LOOKBACK = 8
_N_BUCKETS = 1 << 18
_FEATURES_PER_WORD = 3
# Added to every word count so that one unusual word cannot dominate a very short text's score.
_SMOOTHING_WORDS = 4


@dataclass(frozen=True)
class LabelModel:
    """Priors for ``CLASSES`` and the per-class accuracy of each labeling function.

    Each defect is a separate class. With a single bad class, the labeling functions for a rare
    defect would appear inaccurate on most low-quality documents and be outvoted on the ones they
    target.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of votes, with the good class first."""
        p_bad_vote = np.vstack([1 - self.accuracies[0], self.accuracies[1:]]).T
        log_likelihood = (votes == BAD) @ np.log(p_bad_vote) + (votes == GOOD) @ np.log(
            1 - p_bad_vote
        )
        joint = self.shares * np.exp(log_likelihood)
        return joint / joint.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit the label model by EM from distinct rows of ``votes`` and their document ``counts``.

    Each labeling function has a minimum accuracy on its target defect. At any corpus size, this
    keeps the classes identifiable and stops a clean corpus from being split across them. Weak
    priors stabilize the estimates on small corpora.
    """
    is_target = np.array(
        [[lf.defect == name for lf in LABELING_FUNCTIONS] for name in CLASSES]
    )
    is_good = np.array([[name == "good"] for name in CLASSES])
    prior_votes = np.where(is_target | is_good, 50, 2)
    prior_correct = np.where(is_target | is_good, 0.99, 0.5) * prior_votes

    # Initially assign a defect only if its labeling function and at least one other vote BAD.
    has_multiple_bad_votes = (votes == BAD).sum(axis=1, keepdims=True) > 1
    class_probs = ((votes == BAD) & has_multiple_bad_votes) @ is_target.T.astype(float)
    class_probs[:, 0] = class_probs.sum(axis=1) == 0
    class_probs /= class_probs.sum(axis=1, keepdims=True)
    for _ in range(iterations):
        soft_counts = class_probs.T * counts
        n_correct = np.where(
            is_good, soft_counts @ (votes == GOOD), soft_counts @ (votes == BAD)
        )
        class_sizes = soft_counts.sum(axis=1) + np.where(is_good[:, 0], 4, 0.25)
        accuracies = (n_correct + prior_correct) / (
            soft_counts @ (votes != ABSTAIN) + prior_votes
        )
        model = LabelModel(
            class_sizes / class_sizes.sum(),
            accuracies.clip(is_target * _MIN_TARGET_ACCURACY),
        )
        class_probs = model.posterior(votes)
    return model


def fit_quality_model(
    docs: DataFrame,
    sample_size: int = 6_000,
    words_per_document: int = 96,
    steps: int = 120,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a soft-labeled sample.

    The sample has at most ``sample_size`` documents, with up to ``words_per_document`` words drawn
    evenly from each. Votes are aggregated to counts per combination (at most 3 ** 8) before they
    are collected to fit the label model.
    """
    texts_df = docs.select("doc_id", "text")

    def compute_votes(batch: pa.Array) -> list:
        words = _words(batch)
        return [_encode_votes(words, _compute_word_flags(words))]

    def featurize(batch: pa.Array) -> list:
        words = _words(batch)
        flags = _compute_word_flags(words)
        indices, bounds = training.sample_words_evenly(words, words_per_document)
        features = _hash_features(words, flags)[:, indices].T.ravel()
        feature_lists = ragged.to_list_array(features, bounds * _FEATURES_PER_WORD)
        return [_encode_votes(words, flags), words.counts, feature_lists]

    vote_counts = (
        batches.annotate_documents(texts_df, compute_votes, "ballot int")
        .groupBy("ballot")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by("ballot")
    counts = vote_counts["count"].to_numpy()
    label_model = fit_label_model(
        _decode_votes(vote_counts["ballot"].to_numpy()), counts
    )

    keyed_df = texts_df.withColumn("draw", training.deterministic_uniform())
    sampled_df = keyed_df.filter(col("draw") * int(counts.sum()) < sample_size)
    features_df = batches.annotate_documents(
        sampled_df, featurize, "ballot int, n_words long, features array<int>"
    )
    non_empty_df = features_df.drop("text").filter("n_words > 0")
    sample = non_empty_df.orderBy("draw").limit(sample_size).toArrow()
    targets = label_model.posterior(_decode_votes(sample["ballot"].to_numpy()))[:, 0]
    return QualityModel(
        label_model, *_fit_scorer(sample, targets, label_model.shares[0], steps)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``weak_label``, ``score`` and ``keep`` columns.

    ``weak_label`` and ``score`` are the probability that the document is good according to the
    label model and the scorer, respectively. Both are 0 if the text is null or has no words.
    ``keep`` is true when ``score`` is at least ``threshold``.
    """

    def score_batch(texts: pa.Array) -> list:
        words = _words(texts)
        flags = _compute_word_flags(words)
        has_words = words.counts > 0
        weak_labels = model.labels.posterior(
            _decode_votes(_encode_votes(words, flags))
        )[:, 0]
        sums = ragged.segment_sum(
            model.weights[_hash_features(words, flags)].sum(axis=0), words.bounds
        )
        scores = (
            training.sigmoid(model.bias + sums / (words.counts + _SMOOTHING_WORDS))
            * has_words
        )
        return [weak_labels * has_words, scores, scores >= threshold]

    return batches.annotate_documents(
        docs, score_batch, "weak_label double, score double, keep boolean"
    )


def _words(texts: pa.Array) -> batches.TokenizedTexts:
    return batches.split_words(texts, batches.WHITESPACE, lower=False)


def _compute_word_flags(words: batches.TokenizedTexts) -> np.ndarray:
    """Return a bitmask for each word, with one bit per entry in ``_WORD_FLAGS``."""
    vocabulary = batches.decode_utf8(words.vocabulary)
    vocabulary_flags = np.zeros(len(vocabulary), np.uint16)
    for bit, pattern in enumerate(_WORD_FLAG_PATTERNS.values()):
        has_flag = pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        vocabulary_flags |= has_flag.astype(np.uint16) << bit

    position_in_text = ragged.concat_ranges(np.zeros_like(words.counts), words.counts)

    def repeats_at_lag(lag: int) -> np.ndarray:
        return (words.codes == np.roll(words.codes, lag)) & (position_in_text >= lag)

    repeats_bigram = np.zeros(len(words.codes), bool)
    for is_repeat in map(repeats_at_lag, range(1, _BIGRAM_LOOKBACK + 1)):
        repeats_bigram |= is_repeat & np.roll(is_repeat, 1)
    return (
        vocabulary_flags[words.codes]
        | repeats_at_lag(1).astype(np.uint16) << _WORD_FLAGS.index("repeats_word")
        | repeats_bigram.astype(np.uint16) << _WORD_FLAGS.index("repeats_pair")
    )


def _encode_votes(words: batches.TokenizedTexts, flags: np.ndarray) -> np.ndarray:
    """Encode each text's votes as a base-3 integer, with one digit per labeling function."""
    counts = words.counts
    encoded_votes = np.zeros(len(counts), np.int64)
    for digit, lf in enumerate(LABELING_FUNCTIONS):
        has_flag = flags >> _WORD_FLAGS.index(lf.trait) & 1
        fraction = ragged.segment_sum(has_flag, words.bounds, np.int64) / counts.clip(1)
        severity = (fraction - lf.good) / (lf.bad - lf.good)
        conditions = [counts < lf.min_words, severity <= 0, severity >= 1]
        encoded_votes += (
            np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN) + 1
        ) * 3**digit
    return encoded_votes


def _decode_votes(encoded_votes: np.ndarray) -> np.ndarray:
    return encoded_votes[:, None] // 3 ** np.arange(len(LABELING_FUNCTIONS)) % 3 - 1


def _hash_features(words: batches.TokenizedTexts, flags: np.ndarray) -> np.ndarray:
    """Return three rows of hash buckets: word, word shape, and (previous shape, shape) bigram."""
    shapes = flags.astype(np.uint64) + 1
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[words.bounds[:-1][words.counts > 0]] = 1 << len(_WORD_FLAGS) + 1
    keys = [
        batches.hash_values(words.vocabulary)[words.codes],
        shapes,
        prev_shapes << 32 | shapes,
    ]
    return np.array([batches.mix64(key) % _N_BUCKETS for key in keys], np.intp)


def _fit_scorer(
    sample: pa.Table, targets: np.ndarray, prior: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft targets using gradient descent with momentum."""
    weights = np.zeros(_N_BUCKETS)
    bias = float(np.log(prior / (1 - prior)))
    if not len(targets):
        return weights, bias
    feature_lists = sample["features"].combine_chunks()
    n_words = sample["n_words"].to_numpy()
    active_buckets, features = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    sizes = feature_lists.value_lengths().to_numpy()
    bounds = ragged.bounds_of(sizes)
    # Rescale so that the sampled words represent the whole text.
    scale = _FEATURES_PER_WORD / sizes * n_words / (n_words + _SMOOTHING_WORDS)

    active_weights = np.zeros(len(active_buckets))
    velocity = np.zeros(len(active_buckets))
    for _ in range(steps):
        margins = bias + ragged.segment_sum(active_weights[features], bounds) * scale
        errors = (training.sigmoid(margins) - targets) * scale / len(targets)
        gradient = (
            np.bincount(features, np.repeat(errors, sizes)) + 1e-5 * active_weights
        )
        velocity = 0.95 * velocity - 8 * gradient
        active_weights += velocity
    weights[active_buckets] = active_weights
    return weights, bias
