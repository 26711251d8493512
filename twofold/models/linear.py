"""Logistic regression with and without L2 regularization, scored as a single SQL expression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from twofold.models.additive import Terms, with_additive_score
from twofold.models.base import Learner, Scorer
from twofold.models.blocks import Solver, add
from twofold.models.descent import OptimizationResult, LossEvaluation, minimize
from twofold.models.matrix import sigmoid
from twofold.models.shards import Block
from twofold.models.training import TrainingSet
from twofold.operators.encoding import FeatureLayout
from twofold.runtime.tasks import run_concurrently

MAX_NEWTON_SLOTS = 512
MIN_CURVATURE = 1e-12


@dataclass(frozen=True)
class PenalizedLogistic(Learner):
    """Minimizes the total log loss plus an L2 penalty of ``sum(weights**2) / (2 * cost)``.

    The intercept is not penalized. Newton's method needs about eight passes; models with too many
    features to collect the Hessian use L-BFGS instead.
    """

    cost: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-12

    def train(self, data: TrainingSet) -> LinearScorer:
        solvers = {
            (fit, None): minimize(
                self._objective,
                np.zeros(layout.width + 1),
                self.max_iterations,
                self.tolerance,
            )
            for fit, layout in data.layouts.items()
        }
        results = data.blocks.solve(_evaluate_block_losses, solvers)
        return LinearScorer(
            data.layouts, {fit: results[fit, None] for fit in data.fits}
        )

    def _objective(self, point: np.ndarray) -> Solver:
        loss, gradient, curvature = yield point
        penalty = np.append(np.full(len(point) - 1, 1 / self.cost), 0)
        damping = penalty + MIN_CURVATURE
        return LossEvaluation(
            loss + penalty @ point**2 / 2,
            gradient + penalty * point,
            curvature + (np.diag(damping) if curvature.ndim == 2 else damping),
        )


@dataclass(frozen=True)
class UnpenalizedLogistic(Learner):
    """Unregularized logistic regression, fitted by ``pyspark.ml``."""

    max_iterations: int = 100

    def train(self, data: TrainingSet) -> LinearScorer:
        jobs = [partial(self._fit, data, fit) for fit in data.fits]
        return LinearScorer(
            data.layouts, dict(zip(data.fits, run_concurrently(data.spark, *jobs)))
        )

    def _fit(self, data: TrainingSet, fit: int) -> OptimizationResult:
        estimator = LogisticRegression(maxIter=self.max_iterations, family="binomial")
        # A sparse vector stores a 4-byte index and an 8-byte value per feature, hence the factor 3.
        model = estimator.fit(data.vectors(fit, 3 * len(data.roles.features)))
        n_iterations = model.summary.totalIterations
        point = np.append(model.coefficients.toArray(), np.nan_to_num(model.intercept))
        return OptimizationResult(
            point, n_iterations, n_iterations < self.max_iterations
        )


@dataclass(frozen=True)
class LinearScorer(Scorer):
    """One linear model per fit. Each ``point`` holds one weight per slot, then the intercept."""

    layouts: dict[int, FeatureLayout]
    solutions: dict[int, OptimizationResult]

    def with_score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        terms = {
            fit: Terms(solution.point[-1], solution.point[:, None], solution.point)
            for fit, solution in self.solutions.items()
        }
        return with_additive_score(
            encoded_df, output_col, "{p}[0] * {x}", terms, self.layouts
        )


def evaluate_logistic_loss(
    features: np.ndarray, targets: np.ndarray, point: np.ndarray
) -> LossEvaluation:
    """Compute the total log loss, gradient and Hessian. The last weight is the intercept."""
    features = np.column_stack([features, np.ones(len(features))])
    log_odds = features @ point
    probs = sigmoid(log_odds)
    weighted = features * np.sqrt(probs * (1 - probs))[:, None]
    loss = (np.logaddexp(0, log_odds) - targets * log_odds).sum()
    return LossEvaluation(loss, (probs - targets) @ features, weighted.T @ weighted)


def _evaluate_wide_loss(block: Block, point: np.ndarray) -> LossEvaluation:
    """Compute the log loss, gradient and Hessian diagonal without the cost of one-hot expansion."""
    log_odds = block.matrix.times(point) + point[-1]
    probs = sigmoid(log_odds)
    residuals = probs - block.labels
    variances = probs * (1 - probs)
    return LossEvaluation(
        (np.logaddexp(0, log_odds) - block.labels * log_odds).sum(),
        np.append(block.matrix.slot_sums(residuals), residuals.sum()),
        np.append(block.matrix.slot_sums(variances, power=2), variances.sum()),
    )


def _evaluate_block_losses(block: Block, points: dict[None, np.ndarray]) -> dict:
    if block.matrix.layout.width >= MAX_NEWTON_SLOTS:
        return {
            name: _evaluate_wide_loss(block, point) for name, point in points.items()
        }
    total = dict.fromkeys(points, (0, 0, 0))
    for rows in block.matrix.chunks():
        features, labels = block.matrix[rows].dense(), block.labels[rows]
        total = add(
            total,
            {
                name: evaluate_logistic_loss(features, labels, p)
                for name, p in points.items()
            },
        )
    return total
