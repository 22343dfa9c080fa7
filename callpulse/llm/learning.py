"""Shared classifier utilities: bounded sampling of labelled texts, decision trees and logistic regression."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from callpulse.llm.columns import text_or_empty


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `(doc_id, text, label)` for at most `max_examples` documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and a binary `label`; rows with a null in either are ignored. Multiple labels for a
    document are resolved by majority vote, with ties going to 1. Duplicate ids keep the first text in sort order.
    """
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg((avg(col("label").cast("int")) >= 0.5).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label")
    )


class Condition(NamedTuple):
    """A split condition: `feature > threshold` if `above` is true, otherwise its negation."""

    feature: int
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature rows that satisfy the condition."""
        return (rows[:, self.feature] > self.threshold) == self.above


class Tree(NamedTuple):
    """A decision tree node holding the mean target of its rows. Splits send rows above the threshold to `high`."""

    value: float
    feature: int = -1
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        values = np.full(len(rows), self.value)
        if self.low is not None and len(rows):
            above = rows[:, self.feature] > self.threshold
            values[above], values[~above] = self.high.predict(
                rows[above]
            ), self.low.predict(rows[~above])
        return values

    def paths(
        self, prefix: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the sequence of conditions leading to each descendant node."""
        if self.low is not None:
            for above, child in ((False, self.low), (True, self.high)):
                path = (*prefix, Condition(self.feature, above, self.threshold))
                yield path
                yield from child.paths(path)


def fit_tree(
    rows: np.ndarray,
    targets: np.ndarray,
    depth: int,
    min_leaf: int = 1,
    features: np.ndarray | None = None,
) -> Tree:
    """Fit a decision tree by greedily minimising squared error, equivalent to Gini impurity for binary targets.

    Ties are broken in favour of earlier features.
    """
    num_rows = len(rows)
    leaf = Tree(float(targets.mean()) if num_rows else 0.0)
    if depth == 0 or num_rows < 2 * min_leaf:
        return leaf
    features = np.arange(rows.shape[1]) if features is None else features
    order = np.argsort(rows[:, features].T, kind="stable")
    values = np.take_along_axis(rows[:, features].T, order, 1)
    num_below = np.arange(1, num_rows)
    gains = (
        np.cumsum((targets - leaf.value)[order], 1)[:, :-1] ** 2
        * num_rows
        / (num_below * (num_rows - num_below))
    )
    gains *= (
        (values[:, 1:] > values[:, :-1])
        & (num_below >= min_leaf)
        & (num_rows - num_below >= min_leaf)
    )
    column, split_index = np.unravel_index(gains.round(10).argmax(), gains.shape)
    if gains[column, split_index] < 1e-10:
        return leaf
    feature = int(features[column])
    threshold = float(values[column, split_index : split_index + 2].mean())
    above = rows[:, feature] > threshold
    low, high = (
        fit_tree(rows[mask], targets[mask], depth - 1, min_leaf, features)
        for mask in (~above, above)
    )
    return Tree(leaf.value, feature, threshold, low, high)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing so that the result is always finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_lasso_logistic(
    rows: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise mean log loss plus `penalty` times the weights' L1 norm.

    Each iteration applies coordinate descent to a quadratic upper bound on the loss (Jaakkola and Jordan), so the
    objective never increases. If only one class is present, all weights are zero.
    """
    weights = np.append(np.zeros(rows.shape[1]), prior_log_odds(labels))
    if len(np.unique(labels)) < 2:
        return weights[:-1], float(weights[-1])
    unique_rows, inverse, counts = np.unique(
        rows, axis=0, return_inverse=True, return_counts=True
    )
    feature_means = counts @ unique_rows / len(rows)
    design = np.column_stack([unique_rows - feature_means, np.ones(len(unique_rows))])
    linear_term = np.bincount(inverse.ravel(), labels - 0.5) @ design / len(rows)
    penalties = np.append(np.full(rows.shape[1], penalty), 0.0)
    for _ in range(2000):
        margins = np.maximum(np.abs(design @ weights), 1e-6)
        curvature = counts * np.tanh(margins / 2) / (2 * margins * len(rows))
        neg_gradient = linear_term - (curvature * (design @ weights)) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalties))
        gram = design[:, active].T * curvature @ design[:, active]
        neg_gradient = neg_gradient[active]
        prev_weights = weights.copy()
        for i, column in enumerate(active):
            unpenalised = neg_gradient[i] + gram[i, i] * weights[column]
            weights[column] = (
                np.sign(unpenalised)
                * max(abs(unpenalised) - penalties[column], 0.0)
                / gram[i, i]
            )
            neg_gradient -= gram[i] * (weights[column] - prev_weights[column])
        if np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1] - feature_means @ weights[:-1])
