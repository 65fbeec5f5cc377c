"""Cumulative-link (proportional odds) regression on sparse binary features (McCullagh, 1980).

All grades share one weight vector. For score s, P(grade >= k) = sigmoid(s - threshold[k]). The
thresholds are parameterized by the logarithms of their gaps to keep them in ascending order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import counts_to_row_indices

# Likelihood-ratio cutoff rarely reached by chance. Weights stay 0 up to it; at 3x, the prior has half the maximum width.
_EVIDENCE_THRESHOLD = 12.0
_MIN_PRIOR_WIDTH = 0.3
_NUM_FITS = 3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with ascending ``grades``, one threshold between adjacent grades, and one weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return P(grade >= k) for each row and grade k, with a trailing column of zeros."""
        num_rows = len(offsets) - 1
        scores = np.bincount(
            counts_to_row_indices(np.diff(offsets)), self.weights[features], num_rows
        )
        return np.column_stack(
            [
                np.ones(num_rows),
                sigmoid(scores[:, None] - self.thresholds),
                np.zeros(num_rows),
            ]
        )


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    ratings: np.ndarray,
    num_features: int,
    prior_width: float,
) -> OrdinalModel:
    """Fit a maximum a posteriori (MAP) model to rows of distinct feature indices and their ``ratings``.

    Most words occur in only a few texts and would overfit, so features with a weaker univariate
    association with the grade get a narrower Gaussian prior. Each refit then narrows the priors
    of weights that stayed small and prunes features with negligible weights.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    thresholds = np.empty(0)
    weights = np.zeros(num_features)
    if len(grades) > 1:
        rows = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(offsets))
        lr_statistics = _compute_likelihood_ratios(features, rows, labels, num_features)
        prior_widths = (
            prior_width
            * (lr_statistics - _EVIDENCE_THRESHOLD)
            / (lr_statistics + _EVIDENCE_THRESHOLD)
        )
        for _ in range(_NUM_FITS):
            is_active = prior_widths > _MIN_PRIOR_WIDTH
            features, rows = features[is_active[features]], rows[is_active[features]]
            columns = (np.cumsum(is_active) - 1)[features]
            weights = np.zeros(num_features)
            thresholds, weights[is_active] = _fit_map_estimate(
                rows, columns, labels, prior_widths[is_active]
            )
            prior_widths = np.sqrt(np.abs(weights * prior_widths))
    return OrdinalModel(grades, thresholds, weights.astype(np.float32))


def _fit_map_estimate(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, prior_widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP thresholds and weights under Gaussian priors, for a binary feature matrix in COO format."""
    num_thresholds = labels.max()
    interior_counts = np.bincount(labels)[1:-1]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights = params[num_thresholds:]
        gaps = np.exp(params[1:num_thresholds])
        bounds = np.concatenate(
            [[-np.inf], _decode_thresholds(params[:num_thresholds]), [np.inf]]
        )
        scores = np.bincount(
            rows, (scaled_weights * prior_widths)[columns], len(labels)
        )
        lower_logits = bounds[labels] - scores
        upper_logits = scores - bounds[labels + 1]
        loss = (
            np.logaddexp(0, lower_logits).sum()
            + np.logaddexp(0, upper_logits).sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
        )

        prob_below = sigmoid(lower_logits)
        prob_above = sigmoid(upper_logits)
        threshold_grad = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        cumulative_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (
            cumulative_grad[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        )
        weight_grad = (
            np.bincount(columns, (prob_above - prob_below)[rows], len(prior_widths))
            * prior_widths
            + scaled_weights
        )
        return loss + scaled_weights @ scaled_weights / 2, np.concatenate(
            [cumulative_grad[:1], log_gap_grad, weight_grad]
        )

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros(num_thresholds + len(prior_widths))
    )
    return (
        _decode_thresholds(solution[:num_thresholds]),
        solution[num_thresholds:] * prior_widths,
    )


def _decode_thresholds(first_and_log_gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(first_and_log_gaps[0], np.exp(first_and_log_gaps[1:])))


def _compute_likelihood_ratios(
    features: np.ndarray, rows: np.ndarray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's likelihood-ratio (G-test) statistic, comparing its grade distribution with the overall one."""
    feature_counts = np.bincount(features, minlength=num_features)
    lr_statistics = np.zeros(num_features)
    for label, base_rate in enumerate(np.bincount(labels) / len(labels)):
        feature_ids, observed = np.unique(
            features[(labels == label)[rows]], return_counts=True
        )
        lr_statistics[feature_ids] += (
            2 * observed * np.log(observed / (base_rate * feature_counts[feature_ids]))
        )
    return lr_statistics


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )

        step = direction / max(1, np.abs(direction).max())
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement < 1e-5 * loss:
            break
    return params
