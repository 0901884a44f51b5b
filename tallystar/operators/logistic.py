"""Logistic regression on discrete features, in a single pass over the data.

Rows with identical features are interchangeable, so Spark aggregates them into grouped counts. The
number of groups is bounded by the number of feature combinations, regardless of row count, and the
exact optimum is found from those counts. An iterative solver would scan all rows a hundred times.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GroupedCounts(NamedTuple):
    """Feature values, row count and positive label count for each feature combination."""

    values: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.positives.sum() < self.rows.sum()


def count_by_features(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> GroupedCounts:
    """Count examples by ``feature_cols``, which must be non-null flags or small integer codes."""
    groups = (
        examples.groupBy(*feature_cols)
        .agg(F.count("*"), F.count_if(label_col))
        .collect()
    )
    table = np.array(sorted(groups), dtype=np.int64).reshape(-1, len(feature_cols) + 2)
    return GroupedCounts(table[:, :-2], table[:, -2], table[:, -1])


def fit_logistic(counts: GroupedCounts, l2_penalty: float) -> tuple[float, list[float]]:
    """Return the intercept and weights minimising mean log loss + ``l2_penalty * sum(weights**2)``.

    Uses Newton's method with backtracking, halving any step that does not reduce the loss.
    """
    design_matrix = np.column_stack([np.ones(len(counts.rows)), counts.values])
    row_frac = counts.rows / counts.rows.sum()
    positive_frac = counts.positives / counts.rows.sum()
    ridge = np.diag([0.0] + [2 * l2_penalty] * counts.values.shape[1])

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        log_loss = row_frac @ np.logaddexp(0, log_odds) - positive_frac @ log_odds
        return log_loss + weights @ ridge @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probability = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (row_frac * probability - positive_frac) + ridge @ weights
        )
        hessian = (
            design_matrix.T * (row_frac * probability * (1 - probability))
        ) @ design_matrix + ridge
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        current_loss = loss(weights)
        while loss(weights - step) >= current_loss:
            step /= 2
            if np.abs(step).max() < 1e-10:
                return float(weights[0]), weights[1:].tolist()
        weights = weights - step
