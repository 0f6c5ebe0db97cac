"""Cumulative-link (proportional odds) regression on sparse rows.

All grades share one weight vector: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``, with
ascending thresholds. See McCullagh, "Regression Models for Ordinal Data", 1980.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bindery.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix with ``n_slots`` columns, where ``slots`` holds the column indices."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    n_slots: int

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each stored value."""
        return offsets_to_row_indices(self.offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.owners, weights[self.slots] * self.values, len(self.offsets) - 1
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        return np.bincount(
            self.slots, row_weights[self.owners] * self.values, self.n_slots
        )

    def scaled(self, scales: np.ndarray) -> "SparseRows":
        """Scale each column, dropping those with a scale of 0 and reindexing the rest."""
        mask = scales[self.slots] > 0
        new_indices = np.cumsum(scales > 0) - 1
        slots = self.slots[mask]
        offsets = lengths_to_offsets(mask)[self.offsets]
        values = self.values[mask] * scales[slots]
        return SparseRows(new_indices[slots], values, offsets, np.count_nonzero(scales))


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, thresholds between adjacent grades, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        cdf = _sigmoid(self.thresholds - features.times(self.weights)[:, None])
        return np.diff(cdf, prepend=0, append=1)


def estimate_prior_scales(features: SparseRows, ratings: np.ndarray) -> np.ndarray:
    """Estimate each feature's prior scale as its correlation ratio over its standard deviation.

    With this many features, some correlate with the grades by chance, and the model would overfit
    on the rare ones. Features that do not exceed the strongest expected chance correlation get 0.
    """
    n_rows = max(len(ratings), 1)
    grades = np.unique(ratings)
    mean_correction = features.column_sums(np.ones(n_rows)) ** 2 / n_rows
    ss_total = (
        np.bincount(
            features.slots, np.square(features.values, dtype=float), features.n_slots
        )
        - mean_correction
    )
    ss_total = np.maximum(ss_total, 1e-6)
    ss_by_grade = (
        features.column_sums(ratings == g) ** 2 / np.sum(ratings == g) for g in grades
    )
    eta_squared = (sum(ss_by_grade) - mean_correction) / ss_total
    noise_floor = (
        len(grades) - 1 + 2 * np.log(np.count_nonzero(mean_correction) + 2)
    ) / n_rows
    return np.sqrt(
        np.where(eta_squared > noise_floor, eta_squared * n_rows / ss_total, 0)
    )


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, scales: np.ndarray, max_steps: int = 300
) -> OrdinalModel:
    """Fit the MAP estimate, using a zero-mean normal prior with its own scale for each weight.

    The thresholds are parameterized as the first threshold and the log gaps to keep them ordered.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(features.n_slots)
    scaled = features.scaled(scales)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefs, (first_threshold, *log_gaps) = np.split(params, [scaled.n_slots])
        return coefs, np.append(first_threshold, np.exp(log_gaps))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, increments = unpack_params(params)
        bounds = np.hstack([-np.inf, np.cumsum(increments), np.inf])
        latent = scaled.times(coefs)
        cdf_lo = _sigmoid(bounds[levels] - latent)
        cdf_hi = _sigmoid(bounds[levels + 1] - latent)
        likelihood = np.maximum(cdf_hi - cdf_lo, 1e-300)
        grad_lo = cdf_lo * (1 - cdf_lo) / likelihood
        grad_hi = -cdf_hi * (1 - cdf_hi) / likelihood
        grad_thresholds = (
            np.bincount(levels, grad_lo)[1:] + np.bincount(levels, grad_hi)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad_coefs = coefs - scaled.column_sums(grad_lo + grad_hi)
        return coefs @ coefs / 2 - np.log(likelihood).sum(), np.append(
            grad_coefs, grad_increments
        )

    initial_params = np.zeros(scaled.n_slots + len(grades) - 1)
    coefs, increments = unpack_params(
        _minimize_lbfgs(objective, initial_params, max_steps)
    )
    weights[scales > 0] = coefs * scales[scales > 0]
    return OrdinalModel(grades, np.cumsum(increments), weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * step @ gradient:
            step /= 2
            new_loss, new_gradient = objective(params + step)
        grad_delta = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta, 1 / (step @ grad_delta)))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, rho in reversed(history):
        alphas.append(rho * (step @ direction))
        direction -= alphas[-1] * grad_delta
    _, grad_delta, rho = history[-1]
    direction /= rho * (grad_delta @ grad_delta)
    for step, grad_delta, rho in history:
        direction += (alphas.pop() - rho * (grad_delta @ direction)) * step
    return direction
