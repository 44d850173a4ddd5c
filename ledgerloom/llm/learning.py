"""Shared classifier utilities: label cleaning, stratified sampling and logistic regression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import top_n_per_group

_NEWTON_STEPS = 50


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 20% holdout set, whose labels are used only for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(F.col("label") == F.col("greatest"))
        .select("doc_id", F.col("label").cast("int"))
    )


def sample_per_class(
    df: DataFrame, class_cols: Sequence[str], limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``limit`` rows per class by a hash of ``doc_id``.

    A class is a combination of values in ``class_cols``, which should be a few 0/1 columns. Rows
    are downsampled before the shuffle, so no task receives an entire class.
    """
    # Binary columns produce only a few counts, so broadcasting is safe.
    class_counts = F.broadcast(
        df.groupBy(*class_cols).agg(F.count("*").alias("class_rows"))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    downsampled = df.join(class_counts, list(class_cols)).filter(
        uniform_hash * F.col("class_rows") < 2 * limit + 20
    )
    return top_n_per_group(downsampled, class_cols, [uniform_hash], limit).select(
        *df.columns
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LinearModel(NamedTuple):
    """A linear model that maps features to logits."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit ridge logistic regression on standardised features using Newton's method.

    Platt's label smoothing keeps the coefficients finite even with a single class. Empty input
    returns a model whose logits are always 0.
    """
    if not len(labels):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    # Floor the scale so that near-constant features do not get huge weights.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.r_[np.full(features.shape[1], ridge), 1e-6]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
    )
