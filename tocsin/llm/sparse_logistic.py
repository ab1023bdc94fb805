"""L1-penalised logistic regression on sparse columns, by coordinate descent (Genkin, Lewis and Madigan, 2007)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

SparseColumn = tuple[np.ndarray, np.ndarray]
"""The row indices and values of a feature's non-zero entries."""

_MAX_SWEEPS = 40
_FULL_SWEEP_EVERY = 8
_TOLERANCE = 0.01
_RIDGE = 0.001


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_margins(
    columns: Sequence[SparseColumn], weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the weighted sum of the columns in each row."""
    margins = np.zeros(n_rows)
    for feature in np.flatnonzero(weights):
        rows, values = columns[feature]
        margins[rows] += weights[feature] * values
    return margins


def fit(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit one weight per column on the rows in ``train_mask``. The first column is the intercept (no L1 penalty)."""
    train_columns = [
        (rows[train_mask[rows]], values[train_mask[rows]]) for rows, values in columns
    ]
    weights = np.zeros(len(train_columns))
    margins = np.zeros(len(labels))
    observed_features = [
        feature for feature, (rows, _) in enumerate(train_columns) if len(rows)
    ]
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        previous_weights = weights.copy()
        for feature in observed_features if is_full_sweep else np.flatnonzero(weights):
            rows, values = train_columns[feature]
            predicted = sigmoid(margins[rows])
            curvature = (predicted * (1 - predicted)) @ (values * values) + _RIDGE
            target = (
                weights[feature]
                - ((predicted - labels[rows]) @ values + _RIDGE * weights[feature])
                / curvature
            )
            if feature:
                target = math.copysign(
                    max(abs(target) - penalty / curvature, 0), target
                )
            step = min(max(target - weights[feature], -1), 1)
            weights[feature] += step
            margins[rows] += step * values
        if is_full_sweep and np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
