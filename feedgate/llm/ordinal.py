"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

Each example has a single score, a weighted sum of its features. The probability that its grade is
at most ``j`` is ``sigmoid(thresholds[j] - score)``. All grades therefore share the same weights,
and their cumulative probabilities never cross.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np

logger = logging.getLogger(__name__)

# A sparse feature column, stored as (row indices, values).
SparseColumn = tuple[np.ndarray, np.ndarray]


def predict_expected_grades(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Return the expected grade for each score. ``grades`` must be in ascending order."""
    return grades[0] + _sigmoid(scores[:, None] - thresholds) @ np.diff(grades)


def fit_cumulative_link(
    columns: Sequence[SparseColumn],
    levels: np.ndarray,
    penalty: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 2_000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds. ``levels`` must cover 0, 1, ... without gaps.

    Coordinate descent minimises the negative log-likelihood plus ``penalty`` times the L1 norm of
    the weights, until the relative change in loss over a sweep is within ``tolerance``. Most
    weights stay zero.
    """
    counts = np.bincount(levels)
    cum_counts = counts.cumsum()[:-1]
    thresholds = np.concatenate(
        ([-np.inf], np.log(cum_counts / (len(levels) - cum_counts)), [np.inf])
    )
    weights = np.zeros(len(columns))
    scores = np.zeros(len(levels))
    loss = np.inf
    active_features = range(len(columns))
    for _ in range(max_sweeps):
        for feature in active_features:
            rows, values = columns[feature]
            cdf_lower, cdf_upper = _cumulative_probabilities(
                thresholds, levels[rows], scores[rows]
            )
            gradient = values @ (1 - cdf_upper - cdf_lower)
            hessian = (
                values**2 @ (cdf_upper * (1 - cdf_upper) + cdf_lower * (1 - cdf_lower))
                + 1e-9
            )
            newton_weight = weights[feature] - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - penalty / hessian, 0
            )
            step = min(
                max(soft_thresholded - weights[feature], -1 / values.max()),
                1 / values.max(),
            )
            weights[feature] += step
            scores[rows] += step * values
        _update_thresholds(thresholds, levels, counts, scores)

        cdf_lower, cdf_upper = _cumulative_probabilities(thresholds, levels, scores)
        prev_loss = loss
        loss = (
            penalty * np.abs(weights).sum()
            - np.log(cdf_upper - cdf_lower + 1e-300).sum()
        )
        has_converged = abs(prev_loss - loss) <= tolerance * loss
        if has_converged and len(active_features) == len(columns):
            break
        active_features = (
            range(len(columns)) if has_converged else np.flatnonzero(weights)
        )
    else:
        logger.warning(
            "the ordinal regression did not settle within %d sweeps", max_sweeps
        )
    return weights, thresholds[1:-1]


def _update_thresholds(
    thresholds: np.ndarray, levels: np.ndarray, counts: np.ndarray, scores: np.ndarray
) -> None:
    """Apply one Newton step to each threshold in place, clipped to preserve their order."""
    for level in range(1, len(counts)):
        lower = _sigmoid(thresholds[level] - scores[levels == level - 1])
        upper = _sigmoid(thresholds[level] - scores[levels == level])
        gaps = np.diff(thresholds[level - 1 : level + 2])
        gap_terms = 1 / np.expm1(gaps)
        level_counts = counts[level - 1 : level + 1]
        gradient = (
            upper.sum() - (1 - lower).sum() + np.diff(level_counts * gap_terms)[0]
        )
        hessian = (
            lower @ (1 - lower)
            + upper @ (1 - upper)
            + level_counts @ (gap_terms * (1 + gap_terms))
            + 1e-9
        )
        step_limits = np.minimum(gaps / 2, 1)
        thresholds[level] += np.clip(
            -gradient / hessian, -step_limits[0], step_limits[1]
        )


def _cumulative_probabilities(
    thresholds: np.ndarray, levels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(Y < level)`` and ``P(Y <= level)`` for each example's observed level."""
    return _sigmoid(thresholds[levels] - scores), _sigmoid(
        thresholds[levels + 1] - scores
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
