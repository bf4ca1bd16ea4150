"""Gradient-boosted trees, trained on a bounded sample and scored as a single SQL expression."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, get, lit, sequence

from packhouse.llm.columns import literal_table
from packhouse.llm.training import sigmoid

_SPLITS_PER_FEATURE = 24


class Tree(NamedTuple):
    """A perfect binary decision tree stored in level order.

    Node ``i`` branches to ``2 * i + 2`` if its feature exceeds the threshold ``cuts[i]``, and to
    ``2 * i + 1`` otherwise.
    """

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each feature row."""
        nodes = np.zeros(len(rows), np.intp)
        for _ in range(len(self.features).bit_length()):
            feature_values = rows[np.arange(len(rows)), np.take(self.features, nodes)]
            nodes = 2 * nodes + 1 + (feature_values > np.take(self.cuts, nodes))
        return np.take(self.leaves, nodes - len(self.features))


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are ``slope * sum(leaf values) + intercept``."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return sigmoid(self.slope * self._margins(rows) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array column of features."""
        n_internal = len(self.trees[0].features)

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                feature_value = get(features, get(tree["features"], node))
                return (
                    2 * node + 1 + (feature_value > get(tree["cuts"], node)).cast("int")
                )

            levels = sequence(lit(1), lit(n_internal.bit_length()))
            return get(tree["leaves"], aggregate(levels, lit(0), descend) - n_internal)

        schema = "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
        trees = literal_table([tree._asdict() for tree in self.trees], schema)
        margin = aggregate(trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree))
        return 1 / (1 + exp(-self.slope * margin - self.intercept))

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with slope and intercept fitted to held-out rows by Platt scaling."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        design = np.column_stack([self._margins(rows), np.ones(len(rows))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design @ coefs)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
            coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.values(rows) for tree in self.trees)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the logistic loss of the ensemble so far."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    splits = [
        (feature, threshold)
        for feature, values in enumerate(rows.T)
        for threshold in np.unique(
            np.quantile(np.unique(values), quantiles, method="lower")
        ).tolist()
    ]
    goes_right = np.array(
        [rows[:, feature] > threshold for feature, threshold in splits], np.float32
    ).T.copy()

    trees, margins = [], np.zeros(len(rows))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        grad_hess = np.array([labels - probs, probs * (1 - probs)], np.float32)
        best_splits, nodes = [], np.zeros(len(rows), np.intp)
        for node in range(2**depth - 1):
            node_rows = np.flatnonzero(nodes == node)
            right = grad_hess[:, node_rows] @ goes_right[node_rows]
            left = grad_hess[:, node_rows].sum(axis=1, keepdims=True) - right
            best = int(
                np.argmax(left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1))
            )
            nodes[node_rows] = 2 * node + 1 + goes_right[node_rows, best]
            best_splits.append(splits[best])
        gradient, hessian = (
            np.bincount(nodes - len(best_splits), weights, 2**depth)
            for weights in grad_hess
        )
        leaves = learning_rate * gradient / (hessian + 1)
        trees.append(Tree(*map(list, zip(*best_splits)), leaves.round(6).tolist()))
        margins += trees[-1].values(rows)
    return BoostedTrees(tuple(trees))
