"""Cumulative-link ordinal regression on a sparse matrix (McCullagh, "Regression Models for Ordinal Data", 1980).

All grades share one weight vector: P(grade > k) = sigmoid(x . weights - thresholds[k]), with increasing thresholds.
"""

from collections.abc import Sequence

import numpy as np

# A sparse feature column: (row indices, values).
Feature = tuple[np.ndarray, np.ndarray]

FULL_SWEEPS = 4
# Between full sweeps, only the active set (features with a nonzero weight) is updated.
ACTIVE_SWEEPS = 60
TOLERANCE = 5e-3
MAX_STEP = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _CoordinateDescentSolver:
    """Coordinate descent with Newton steps. ``cuts`` holds the thresholds, padded with -inf and +inf."""

    def __init__(
        self,
        features: Sequence[Feature],
        grades: np.ndarray,
        sparsity: float,
        shrinkage: float,
    ):
        self.features = features
        self.grades = grades
        self.sparsity = sparsity
        self.shrinkage = shrinkage
        cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
        self.cuts = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
        self.weights = np.zeros(len(features))
        self.scores = np.zeros(len(grades))

    def move_weight(self, feature_index: int) -> float:
        rows, values = self.features[feature_index]
        grades = self.grades[rows]
        scores = self.scores[rows]
        weight = self.weights[feature_index]
        upper = sigmoid(self.cuts[grades + 1] - scores)
        lower = sigmoid(self.cuts[grades] - scores)
        gradient = (
            values @ (1 - upper - lower) + self.sparsity + self.shrinkage * weight
        )
        hessian = (
            values**2 @ (upper * (1 - upper) + lower * (1 - lower)) + self.shrinkage
        )
        step = max(-weight, -MAX_STEP, min(MAX_STEP, -gradient / hessian))
        self.weights[feature_index] += step
        self.scores[rows] += step * values
        return abs(step)

    def move_cut(self, cut_index: int) -> float:
        below = sigmoid(
            self.cuts[cut_index] - self.scores[self.grades == cut_index - 1]
        )
        above = sigmoid(self.cuts[cut_index] - self.scores[self.grades == cut_index])
        gaps = np.diff(self.cuts[cut_index - 1 : cut_index + 2])
        gap_gradients = np.exp(-gaps) / -np.expm1(-gaps)
        gap_terms = gap_gradients * [len(below), len(above)]
        gradient = above.sum() + gap_terms[1] - (1 - below).sum() - gap_terms[0]
        hessian = (
            below @ (1 - below)
            + above @ (1 - above)
            + gap_terms @ (1 + gap_gradients)
            + self.shrinkage
        )
        # Limit the step to half the distance to a neighbouring threshold so the thresholds stay ordered.
        max_decrease, max_increase = np.minimum(gaps / 2, MAX_STEP)
        step = np.clip(-gradient / hessian, -max_decrease, max_increase)
        self.cuts[cut_index] += step
        return abs(step)

    def sweep(self, feature_indices: Sequence[int]) -> float:
        return max(
            [
                0,
                *map(self.move_weight, feature_indices),
                *map(self.move_cut, range(1, len(self.cuts) - 1)),
            ]
        )


def fit_ordinal(
    features: Sequence[Feature], grades: np.ndarray, sparsity: float, shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative weights and the thresholds that maximize the likelihood under L1 and L2 penalties.

    ``grades`` start at 0 and every grade must occur. ``shrinkage``, the L2 penalty, must be positive.
    """
    solver = _CoordinateDescentSolver(features, grades, sparsity, shrinkage)
    for _ in range(FULL_SWEEPS):
        if solver.sweep(range(len(features))) < TOLERANCE:
            break
        for _ in range(ACTIVE_SWEEPS):
            if solver.sweep(np.flatnonzero(solver.weights)) < TOLERANCE:
                break
    return solver.weights, solver.cuts[1:-1]
