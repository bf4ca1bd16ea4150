"""Shared helpers for the small models: bounded sampling, logistic regression and thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from packhouse.llm.batches import TokenizedTexts, bounds_of, concat_ranges


def deterministic_uniform() -> Column:
    """Return a hash-based value in [0, 1) for each document that is stable across runs."""
    return shiftrightunsigned(xxhash64("doc_id", "text"), 11) / float(1 << 53)


def sample_words_evenly(
    words: TokenizedTexts, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of up to ``max_words`` evenly spaced words per text, and per-text offsets."""
    n_sampled = np.minimum(words.counts, max_words)
    steps = concat_ranges(np.zeros_like(n_sampled), n_sampled) * np.repeat(
        words.counts, n_sampled
    )
    return np.repeat(words.bounds[:-1], n_sampled) + steps // np.repeat(
        n_sampled, n_sampled
    ), bounds_of(n_sampled)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def threshold_for_precision(
    confidence: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold at which holdout predictions reach ``precision``.

    If no threshold qualifies, return infinity so that nothing is accepted.
    """
    neg_thresholds, threshold_indices = np.unique(-confidence, return_inverse=True)
    n_correct = np.cumsum(
        np.bincount(threshold_indices, is_correct, len(neg_thresholds))
    )
    n_accepted = np.cumsum(
        np.bincount(threshold_indices, minlength=len(neg_thresholds))
    )
    candidates = np.flatnonzero(n_correct >= precision * n_accepted)
    return float(-neg_thresholds[candidates[-1]]) if len(candidates) else float("inf")
