"""Fit a cumulative-link model: P(level <= k) = sigmoid(thresholds[k] - weights . features)."""

import warnings
from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# Stop once the relative decrease in loss over the last ten iterations falls below this value.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000
# Number of reweighted L1 refits of the nonzero weights. Larger weights get a smaller penalty.
REFITS = 1
# Minimum number of columns added to the working set per round, provided that many would reduce the loss.
COLUMNS_AT_A_TIME = 100
_ENTRY_BATCH_SIZE = 2**15


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        """Compute the matrix-vector product in batches to limit memory overhead."""
        product = np.zeros(n_rows)
        for start in range(0, len(self.values), _ENTRY_BATCH_SIZE):
            rows, columns, values = (
                array[start : start + _ENTRY_BATCH_SIZE] for array in self
            )
            product += np.bincount(rows, vector[columns] * values, n_rows)
        return product

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values)

    def energies(self) -> np.ndarray:
        """Return the squared L2 norm of each column."""
        n_rows = self.rows.max(initial=-1) + 1
        n_columns = self.columns.max(initial=-1) + 1
        return (
            self._replace(values=self.values**2)
            .transposed()
            .times(np.ones(n_rows), n_columns)
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by `column_mask`."""
        entries = column_mask[self.columns]
        return SparseRows(
            self.rows[entries],
            (np.cumsum(column_mask) - 1)[self.columns[entries]],
            self.values[entries],
        )


def _to_ordered_thresholds(unconstrained: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log gaps) to increasing thresholds."""
    return np.cumsum(
        np.concatenate([unconstrained[:1], np.exp(np.minimum(unconstrained[1:], 30))])
    )


def _log_sigmoid(x: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -x)


def negative_log_likelihood(
    parameters: np.ndarray, x: SparseRows, levels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. `parameters` holds the threshold parameters followed by the weights."""
    n_thresholds = levels.max()
    unconstrained = parameters[:n_thresholds]
    weights = parameters[n_thresholds:]
    bounds = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(unconstrained), [np.inf]]
    )
    scores = x.times(weights, len(levels))
    upper = bounds[levels + 1] - scores
    lower = bounds[levels] - scores
    # Write sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability in the tails.
    gap_factor = -np.expm1(-np.maximum(upper - lower, 1e-12))
    loss = -(_log_sigmoid(upper) + _log_sigmoid(-lower) + np.log(gap_factor)).sum()

    grad_upper = -np.exp(_log_sigmoid(-upper)) - (1 - gap_factor) / gap_factor
    grad_lower = np.exp(_log_sigmoid(lower)) + (1 - gap_factor) / gap_factor
    grad_thresholds = (
        np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
    )
    grad_unconstrained = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1], np.diff(bounds[1:-1])]
    )
    grad_weights = x.transposed().times(-(grad_upper + grad_lower), len(weights))
    return loss, np.concatenate([grad_unconstrained, grad_weights])


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = (
            direction * scale * (step @ grad_diff / (grad_diff @ (scale * grad_diff)))
        )
    else:
        direction = direction * scale / max(1, np.abs(direction * scale).sum())
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimize(
    loss_fn: Callable, point: np.ndarray, penalty: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Minimize `loss_fn(point) + penalty . |point|` by orthant-wise L-BFGS. `scale` is the initial inverse Hessian."""
    loss, gradient = loss_fn(point)
    objectives = [loss + penalty @ np.abs(point)]
    history = deque(maxlen=10)
    for _ in range(MAX_ITERATIONS):
        gradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0)
        pseudo_gradient = np.where(
            point == 0, gradient_at_zero, gradient + penalty * np.sign(point)
        )
        orthant = np.sign(np.where(point == 0, -pseudo_gradient, point))
        direction = _lbfgs_direction(pseudo_gradient, history, scale)
        for step_size in 0.5 ** np.arange(30):
            trial = point + step_size * direction
            trial[(penalty > 0) & (np.sign(trial) != orthant)] = 0
            loss, trial_gradient = loss_fn(trial)
            objective = loss + penalty @ np.abs(trial)
            if objective < objectives[-1] + 1e-4 * min(
                0, pseudo_gradient @ (trial - point)
            ):
                break
        else:
            return point
        step = trial - point
        # Weights that stay at zero give no information about the curvature along the step.
        grad_diff = np.where(step == 0, 0, trial_gradient - gradient)
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        point, gradient = trial, trial_gradient
        objectives.append(objective)
        if len(objectives) > 10 and objectives[-11] - objective < TOLERANCE * objective:
            return point
    warnings.warn(
        f"the ordinal model still improved after {MAX_ITERATIONS} steps", stacklevel=2
    )
    return point


def _fit_columns(
    x: SparseRows,
    levels: np.ndarray,
    parameters: np.ndarray,
    penalty: np.ndarray,
    column_mask: np.ndarray,
) -> np.ndarray:
    """Return `parameters` with the thresholds and the selected columns' weights fitted. Other weights must be 0."""
    n_thresholds = levels.max()
    submatrix = x.only(column_mask)
    is_trainable = np.concatenate([np.ones(n_thresholds, bool), column_mask])
    fitted = parameters.copy()
    fitted[is_trainable] = _minimize(
        partial(negative_log_likelihood, x=submatrix, levels=levels),
        parameters[is_trainable],
        np.concatenate([np.zeros(n_thresholds), penalty[column_mask]]),
        1
        / np.concatenate(
            [np.full(n_thresholds, len(levels) / 10), submatrix.energies() + 1]
        ),
    )
    return fitted


def fit(
    x: SparseRows, levels: np.ndarray, lasso: float, evidence: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood, with an L1 penalty of strength `lasso` on the weights.

    Each column's penalty is divided by its `evidence`, so among correlated columns the best-supported one gets the
    weight. Most weights stay at 0, so only a working set is fitted, which grows until no column outside it could
    reduce the loss. The refits correct the lasso's shrinkage of large weights. `levels` must contain every integer
    from 0 to its maximum, which must be at least 1.
    """
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    n_thresholds = len(cdf)
    norms = np.sqrt(x.energies() + 1)
    parameters = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), np.zeros(len(norms))]
    )
    penalty = np.full(len(norms), lasso / evidence)
    is_active = np.zeros(len(norms), bool)
    while True:
        gain = (
            np.abs(negative_log_likelihood(parameters, x, levels)[1][n_thresholds:])
            - penalty
        ) / norms
        candidates = np.flatnonzero((gain > 0) & ~is_active)
        if not len(candidates):
            break
        is_active[
            candidates[
                np.argsort(-gain[candidates])[: max(COLUMNS_AT_A_TIME, is_active.sum())]
            ]
        ] = True
        parameters = _fit_columns(x, levels, parameters, penalty, is_active)
    for _ in range(REFITS):
        magnitudes = np.abs(parameters[n_thresholds:])
        parameters = _fit_columns(
            x, levels, parameters, lasso / (evidence + magnitudes), magnitudes > 0
        )
    return parameters[n_thresholds:], _to_ordered_thresholds(parameters[:n_thresholds])
