"""Shared classifier utilities: label cleaning, bounded training samples, and logistic regression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import sanitized_text
from wearwatch.sources.scratch import cached

# A training example: distinct hash bucket indices, their L2-normalized values, and the label.
Example = tuple[np.ndarray, np.ndarray, float]

_FOLDS = 3
_EPOCHS = 5


@dataclass(frozen=True)
class HashedModel:
    """Logistic regression with one weight per hash bucket, scaled to produce calibrated log odds."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, buckets: Ragged, values: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row, given its bucket indices and aligned feature values."""
        return buckets.sums(self.weights[buckets.values] * values) + self.intercept


def filter_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    label = col(column).try_cast("double")
    valid = (
        labels.select(col("doc_id").cast("long"), label.alias("label"))
        .dropna()
        .where("label in (0, 1)")
    )
    label_range = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range.where("label = highest").drop("highest")


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number between 0 and 1."""
    return F.abs(xxhash64(*values) / 2.0**63)


def sample_by_hash(df: DataFrame, limit: int, hash_col: Column) -> pa.Table:
    """Collect the ``limit`` rows with the smallest ``hash_col``, a `uniform_hash` column.

    Rows are counted and pre-filtered first; otherwise every task would send ``limit`` rows to a single node.
    """
    with cached(df):
        candidates = df.where(hash_col <= (2 * limit + 100) / max(df.count(), 1))
        return candidates.orderBy(hash_col).limit(limit).toArrow()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the full ``text`` for at most ``max_rows`` labelled documents.

    Sampling uses a hash of the id, so the result does not depend on partitioning. Duplicate ids resolve to
    the lexicographically smallest text.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    matched = filter_consistent_labels(labels, column).join(
        texts, "doc_id", "left_semi"
    )
    sample = docs.sparkSession.createDataFrame(
        sample_by_hash(matched, max_rows, uniform_hash("doc_id")), matched.schema
    )
    return (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a low-dimensional ridge logistic regression with damped Newton steps and return (weights, intercept).

    Labels are smoothed as in Platt scaling, so the fit stays finite for separable or single-class data.
    Empty input yields all zeros, and therefore a probability of 0.5.
    """
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + 0.5 * ridge @ weights**2

    weights = np.zeros(len(ridge))
    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + ridge * weights
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-8:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def fit_hashed_model(
    examples: Sequence[Example],
    n_buckets: int,
    learning_rate: float,
    pseudo_labelled: Sequence[Example] = (),
) -> tuple[HashedModel, np.ndarray]:
    """Fit a calibrated model and return it with the out-of-fold log odds of each example.

    Runs three-fold cross-validation, calibrates the out-of-fold predictions with Platt scaling, and averages the
    three models. ``pseudo_labelled`` examples are used for training but not for calibration.
    """
    margins = np.zeros(len(examples))
    weights = np.zeros(n_buckets)
    for fold in range(_FOLDS):
        train_examples = [
            example for i, example in enumerate(examples) if i % _FOLDS != fold
        ]
        fold_weights = _fit_sgd(
            [*train_examples, *pseudo_labelled], n_buckets, learning_rate
        )
        margins[fold::_FOLDS] = [
            fold_weights[indices] @ values
            for indices, values, _ in examples[fold::_FOLDS]
        ]
        weights += fold_weights / _FOLDS
    (slope,), intercept = fit_logistic(
        margins[:, None], np.array([label for *_, label in examples]), penalty=0.1
    )
    return (
        HashedModel((slope * weights).astype(np.float32), intercept),
        slope * margins + intercept,
    )


def _fit_sgd(
    examples: Sequence[Example], n_buckets: int, learning_rate: float
) -> np.ndarray:
    """Minimize the logistic loss with SGD, using a seeded shuffle and a linearly decaying learning rate."""
    weights = np.zeros(n_buckets, np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            indices, values, label = examples[i]
            active_weights = weights.take(indices)
            error = label - 0.5 - 0.5 * math.tanh(0.5 * float(active_weights @ values))
            weights.put(
                indices,
                active_weights + learning_rate * (1 - epoch / _EPOCHS) * error * values,
            )
    return weights
