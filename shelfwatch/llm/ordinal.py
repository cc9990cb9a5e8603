"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980).

All grades share one weight vector and are separated by ordered thresholds:
P(grade > k) = sigmoid(score - thresholds[k]). The weights are L1-regularized, so predictions depend
on a few informative words rather than on many spurious correlations.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        sums = np.add.reduceat(
            np.append(weights[self.columns] * self.values, 0), self.bounds[:-1]
        )
        return np.where(np.diff(self.bounds) > 0, sums, 0)

    def totals(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        terms = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, terms, num_features)

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the matrix restricted to the columns in `column_mask`, reindexed from 0."""
        entries = np.flatnonzero(column_mask[self.columns])
        columns = (np.cumsum(column_mask) - 1)[self.columns[entries]]
        return SparseRows(
            columns, self.values[entries], np.searchsorted(entries, self.bounds)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _newton_step(
    gradient: np.ndarray, history: list, inv_hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    `history` holds the recent `(s, y)` pairs of parameter and gradient differences.
    """
    history = [(s, y) for s, y in history if s @ y > 1e-12]
    step, alphas = gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ step / (s @ y))
        step -= alphas[-1] * y
    step *= inv_hessian_diag
    if history:
        s, y = history[-1]
        step *= s @ y / (y @ (inv_hessian_diag * y))
    for (s, y), alpha in zip(history, reversed(alphas)):
        step += (alpha - y @ step / (s @ y)) * s
    return step


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    penalties: np.ndarray,
    inv_hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimise `objective + penalties @ abs(params)` until convergence.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007). `inv_hessian_diag` is the initial
    estimate of the inverse Hessian's diagonal.
    """
    loss, gradient = objective(params)
    losses = deque([loss + penalties @ np.abs(params)], _LBFGS_HISTORY_SIZE)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while len(losses) < _LBFGS_HISTORY_SIZE or losses[0] - losses[-1] > _TOLERANCE * (
        1 + losses[-1]
    ):
        soft_thresholded = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, soft_thresholded, gradient + penalties * np.sign(params)
        )
        free_indices = np.flatnonzero((params != 0) | (pseudo_gradient != 0))
        free_history = [(s[free_indices], y[free_indices]) for s, y in history]
        direction = np.zeros_like(params)
        direction[free_indices] = -_newton_step(
            pseudo_gradient[free_indices], free_history, inv_hessian_diag[free_indices]
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step_size in 0.5 ** np.arange(40):
            trial = params + step_size * direction
            trial[(np.sign(trial) != orthant) & (penalties > 0)] = 0
            loss, trial_gradient = objective(trial)
            loss += penalties @ np.abs(trial)
            if loss < losses[-1] + min(1e-4 * pseudo_gradient @ (trial - params), 0):
                break
        else:
            return params
        history.append((trial - params, trial_gradient - gradient))
        losses.append(loss)
        params, gradient = trial, trial_gradient
    return params


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build the thresholds from the first threshold and the log gaps, which keeps them ordered."""
    return np.cumsum(
        np.append(threshold_params[0], np.exp(np.clip(threshold_params[1:], -20, 20)))
    )


def _negative_log_likelihood(
    scores: np.ndarray, threshold_params: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the NLL of `ranks` and its gradients with respect to `scores` and `threshold_params`."""
    thresholds = _decode_thresholds(threshold_params)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - cutpoints[ranks]
    upper_margin = cutpoints[ranks + 1] - scores
    gap_factor = -np.expm1(-np.diff(cutpoints))[ranks]
    loss = np.sum(
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    prob_below = sigmoid(-lower_margin)
    prob_above = sigmoid(-upper_margin)
    gap_term = 1 / gap_factor - 1
    threshold_grad = np.bincount(ranks, prob_below + gap_term)[1:]
    threshold_grad -= np.bincount(ranks, prob_above + gap_term)[:-1]
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, np.diff(thresholds)
    )
    return loss, prob_above - prob_below, threshold_param_grad


def _refit(
    features: SparseRows,
    ranks: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    num_features = len(weights)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, score_grad, threshold_param_grad = _negative_log_likelihood(
            features.scores(params[:num_features]), params[num_features:], ranks
        )
        return loss, np.append(
            features.totals(score_grad, num_features), threshold_param_grad
        )

    squared_norms = np.append(
        np.bincount(features.columns, features.values**2, num_features),
        [len(ranks)] * len(threshold_params),
    )
    penalties = np.append(
        np.full(num_features, penalty), np.zeros(len(threshold_params))
    )
    solution = _minimise(
        objective,
        np.append(weights, threshold_params),
        penalties,
        1 / (1 + squared_norms),
    )
    return np.split(solution, [num_features])


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to `ranks`, which must cover every value from 0 to some k > 0.

    Most weights end up zero, so only a working set of features is fitted. The features with the
    largest absolute gradients are added to it until no remaining feature can reduce the loss.
    """
    weights = np.zeros(num_features)
    threshold_params = np.zeros(ranks.max())
    working_set = np.zeros(num_features, bool)
    while True:
        active_features = features.only(working_set)
        weights[working_set], threshold_params = _refit(
            active_features, ranks, weights[working_set], threshold_params, penalty
        )
        abs_gradient = np.abs(
            features.totals(
                _negative_log_likelihood(
                    features.scores(weights), threshold_params, ranks
                )[1],
                num_features,
            )
        )
        candidates = np.flatnonzero((abs_gradient > penalty) & ~working_set)
        if not len(candidates):
            return weights, _decode_thresholds(threshold_params)
        working_set[
            candidates[
                np.argsort(-abs_gradient[candidates], kind="stable")[
                    : 100 + working_set.sum()
                ]
            ]
        ] = True
