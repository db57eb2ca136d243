"""Logistic regression on a sparse matrix of bounded size."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-3
# Prior log odds for a category with no evidence in the training data.
_PRIOR_INTERCEPT = -4.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray, n_columns: int
    ) -> "SparseRows":
        """Build a matrix from per-row lists of column indices and values."""
        rows = np.repeat(
            np.arange(len(columns)), np.asarray(pc.list_value_length(columns))
        )
        flat = (np.asarray(pc.list_flatten(lists)) for lists in (columns, values))
        return cls(rows, *flat, len(columns), n_columns)

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with ``values`` appended as the last column."""
        return SparseRows(
            np.append(self.rows, np.arange(self.n_rows)),
            np.append(self.columns, np.full(self.n_rows, self.n_columns)),
            np.append(self.values, values),
            self.n_rows,
            self.n_columns + 1,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.n_columns
        )


def predict_probabilities(matrix: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row. The last element of ``weights`` is the intercept."""
    return _sigmoid(matrix.times(weights) + weights[-1])


def fit_logistic(
    matrix: SparseRows, labels: np.ndarray, scales: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize log loss plus ``penalty / 2`` times the squared L2 norm of ``weights / scales``.

    ``labels`` are 0 or 1, or NaN to exclude a row. Uses nonlinear conjugate gradients with a
    backtracking line search that halves the Newton step until the loss does not increase.
    """
    is_labeled, scales, labels = (
        ~np.isnan(labels),
        np.append(scales, 1.0),
        np.nan_to_num(labels),
    )
    matrix = matrix.with_column(np.ones(matrix.n_rows))
    values = matrix.values * scales[matrix.columns] * is_labeled[matrix.rows]
    nonzero = values != 0
    matrix = replace(
        matrix,
        rows=matrix.rows[nonzero],
        columns=matrix.columns[nonzero],
        values=values[nonzero],
    )
    squared = replace(matrix, values=matrix.values**2)

    def loss(logits: np.ndarray, weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty / 2 * weights @ weights

    weights, logits = np.zeros(len(scales)), np.full(matrix.n_rows, _PRIOR_INTERCEPT)
    direction = np.zeros(len(scales))
    prev_gradient = np.zeros(len(scales))
    prev_sq_norm = 1.0
    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(logits)
        variance = probabilities * (1 - probabilities)
        gradient = matrix.transposed_times(probabilities - labels) + penalty * weights
        preconditioned = gradient / (squared.transposed_times(variance) + penalty)
        if (sq_norm := preconditioned @ gradient) < _TOLERANCE:
            break
        direction = (
            max(preconditioned @ (gradient - prev_gradient) / prev_sq_norm, 0)
            * direction
            - preconditioned
        )
        logit_delta = matrix.times(direction)
        step = -(gradient @ direction) / (
            variance @ logit_delta**2 + penalty * direction @ direction
        )
        current_loss = loss(logits, weights)
        while (
            loss(logits + step * logit_delta, weights + step * direction) > current_loss
        ):
            step /= 2
        weights, logits = weights + step * direction, logits + step * logit_delta
        prev_gradient, prev_sq_norm = gradient, sq_norm
    weights[-1] += _PRIOR_INTERCEPT
    return weights * scales


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
