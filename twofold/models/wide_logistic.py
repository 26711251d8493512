"""Penalised logistic regression with one high-cardinality ("wide") categorical feature.

The wide feature's cardinality grows with the data, so its weights stay in a DataFrame. Each row has
only one of its categories, so their Hessian block is diagonal and can be eliminated on the
executors. Each exact Newton step then solves only a small system for the remaining coefficients.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions import scores
from twofold.functions.sql import literal, quote, quote_identifiers
from twofold.functions.values import as_category
from twofold.models.descent import (
    MIN_STEP_SIZE,
    SUFFICIENT_DECREASE,
    OptimizationResult,
)
from twofold.models.matrix import Matrix, sigmoid
from twofold.operators.categories import ModeImputation, ModeImputer
from twofold.operators.cleaning import require_columns
from twofold.operators.encoding import (
    CODES,
    NUMBERS,
    Encoding,
    FeatureLayout,
    standard_encoder,
)
from twofold.operators.joins import join_lookup
from twofold.operators.roles import ColumnRoles
from twofold.runtime.stages import FittedStage, Stage
from twofold.runtime.storage import checkpoint, release
from twofold.runtime.tasks import run_concurrently, ship_package


@dataclass(eq=False)
class WideLogistic(Stage):
    """``PenalizedLogistic`` on the standard encoding, with high-cardinality column ``wide``."""

    roles: ColumnRoles
    wide: str
    cost: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-12

    def _fit(self, dataset: DataFrame) -> FittedWideLogistic:
        spark = dataset.sparkSession
        ship_package(spark)
        other_cols = tuple(name for name in self.roles.categorical if name != self.wide)
        encoding, imputation = run_concurrently(
            spark,
            lambda: standard_encoder(replace(self.roles, categorical=other_cols)).fit(
                dataset
            ),
            lambda: ModeImputer([self.wide]).fit(dataset),
        )
        exprs = (
            f"{quote(self.wide)} AS value",
            f"INT({quote(self.roles.label)}) AS label",
        )
        train_df = encoding.encode(imputation.transform(dataset)).selectExpr(
            NUMBERS, CODES, *exprs
        )
        train_df = checkpoint(train_df)
        solution, weights = self._descend(train_df, encoding.layout())
        release(train_df)
        return FittedWideLogistic(encoding, imputation, solution, weights)

    def _descend(
        self, df: DataFrame, layout: FeatureLayout
    ) -> tuple[OptimizationResult, DataFrame]:
        empty_weights = df.limit(0).selectExpr("value", "0D AS weight")
        current = self._measure(df, layout, np.zeros(layout.width + 1), empty_weights)
        step_size, iteration = 1.0, 1
        while not (
            converged := current.promised <= self.tolerance * max(current.loss, 1)
        ):
            if iteration >= self.max_iterations or step_size < MIN_STEP_SIZE:
                break
            candidate = self._measure(df, layout, *current.moved(step_size))
            if (
                candidate.loss
                <= current.loss - SUFFICIENT_DECREASE * step_size * current.promised
            ):
                current, candidate, step_size, iteration = (
                    candidate,
                    current,
                    1.0,
                    iteration + 1,
                )
            else:
                step_size /= 4
            release(candidate.sums)
        point, weights = current.moved(float(converged))
        weights = checkpoint(weights)
        release(current.sums)
        return OptimizationResult(point, iteration, bool(converged)), weights

    def _measure(
        self,
        df: DataFrame,
        layout: FeatureLayout,
        point: np.ndarray,
        weights: DataFrame,
    ) -> _NewtonState:
        """Aggregate loss, gradient and Hessian per wide category and non-wide slot in one pass."""
        names = ["loss", "gradient", *(f"h{slot}" for slot in range(len(point)))]
        schema = f"slot BIGINT, value STRING, weight DOUBLE, {' DOUBLE, '.join(names)} DOUBLE"
        sums_df = checkpoint(
            join_lookup(df, weights, ["value"])
            .fillna(0, "weight")
            .mapInArrow(partial(_compute_derivatives, layout, point, names), schema)
            .groupBy("slot", "value", "weight")
            .agg(*(F.sum(name).alias(name) for name in names))
        )
        schur_df = sums_df.mapInArrow(
            partial(_partial_schur_complement, names, self.cost),
            "cell BIGINT, x DOUBLE",
        )
        indices, totals = map(
            np.asarray, schur_df.groupBy("cell").sum("x").toArrow().columns
        )
        system = np.bincount(indices, totals, len(names) ** 2).reshape(len(names), -1)

        penalty = np.append(np.full(layout.width, 1 / self.cost), 0)
        gradient = system[2:, 1] + penalty * point
        step = -np.linalg.lstsq(system[2:, 2:] + np.diag(penalty), gradient)[0]
        loss = system[0, 0] + penalty @ point**2 / 2
        expected_decrease = -system[1, 1] - gradient @ step
        return _NewtonState(point, step, sums_df, self.cost, loss, expected_decrease)


@dataclass(eq=False)
class FittedWideLogistic(FittedStage):
    """Holds the non-wide coefficients in ``solution`` and the wide ``weights`` by ``value``."""

    encoding: Encoding
    fill: ModeImputation
    solution: OptimizationResult
    weights: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, terms = self._with_terms(dataset)
        score_expr = " + ".join(terms.values())
        return encoded_df.selectExpr(
            *quote_identifiers(dataset.columns),
            f"{score_expr} AS score",
            f"{scores.sigmoid(score_expr)} AS probability",
            f"INT({score_expr} > 0) AS prediction",
        )

    def odds_factors(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each row's ``probability`` and an ``odds_factor`` per ``feature`` and intercept.

        The product of a row's factors equals its odds. Unseen categories have a factor of 1.
        """
        encoded_df, terms = self._with_terms(df)
        stack_args = ", ".join(
            f"{literal(name)}, exp({term})" for name, term in terms.items()
        )
        return encoded_df.selectExpr(
            *quote_identifiers(key),
            f"stack({len(terms)}, {stack_args}) AS (feature, odds_factor)",
            f"{scores.sigmoid(' + '.join(terms.values()))} AS probability",
        )

    def _with_terms(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return the encoded rows and a SQL expression for each feature's log-odds contribution."""
        ((wide_col, mode),) = self.fill.modes.items()
        point = self.solution.point
        layout = self.encoding.layout()
        terms = dict.fromkeys(self.encoding.numbers.scalings, "0D")
        for slot, name in enumerate(self.encoding.numeric_columns()):
            terms[name] = f"{literal(point[slot])} * {NUMBERS}[{slot}]"
        for i, name in enumerate(self.encoding.categories.vocabularies):
            coefficients = point[layout.offsets[i] :][: layout.sizes[i]]
            terms[name] = f"{literal([0.0, *coefficients])}[{CODES}[{i}] + 1]"
        require_columns(df, [wide_col])
        join_key_expr = (
            f"coalesce({as_category(df.schema[wide_col])}, {literal(mode)}) AS _value"
        )
        encoded_df = self.encoding.encode(df).selectExpr("*", join_key_expr)
        encoded_df = join_lookup(
            encoded_df, self.weights.toDF("_value", "_weight"), ["_value"]
        )
        return encoded_df, terms | {
            wide_col: "coalesce(_weight, 0D)",
            "intercept": literal(point[-1]),
        }


class _NewtonState(NamedTuple):
    """Optimiser state at ``point``, with its Newton ``step`` and the expected loss decrease."""

    point: np.ndarray
    step: np.ndarray
    sums: DataFrame
    cost: float
    loss: float
    promised: float

    def moved(self, step_size: float) -> tuple[np.ndarray, DataFrame]:
        """Return all weights after applying the Newton step scaled by ``step_size``."""
        coupling = " + ".join(
            f"h{slot} * {literal(delta)}" for slot, delta in enumerate(self.step)
        )
        penalty = literal(1 / self.cost)
        curvature = f"h{len(self.step) - 1}"
        update_expr = (
            f"(gradient + {penalty} * weight + {coupling}) / ({curvature} + {penalty})"
        )
        weights = self.sums.filter("value IS NOT NULL").selectExpr(
            "value", f"weight - {literal(step_size)} * {update_expr} AS weight"
        )
        return self.point + step_size * self.step, weights


def _compute_derivatives(
    layout: FeatureLayout,
    point: np.ndarray,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = Matrix.from_arrow(batch[NUMBERS], batch[CODES], layout).dense()
        x = np.column_stack([x, np.ones(len(x))])
        labels = np.asarray(batch["label"])
        log_odds = x @ point + np.asarray(batch["weight"])
        probs = sigmoid(log_odds)
        residuals = probs - labels
        weighted_x = x * (probs * (1 - probs))[:, None]
        loss = np.zeros(len(point))
        loss[0] = (np.logaddexp(0, log_odds) - labels * log_odds).sum()

        row_terms = [np.zeros(len(batch)), residuals, *weighted_x.T.copy()]
        keys = [pa.nulls(len(batch), pa.int64()), batch["value"], batch["weight"]]
        columns = ["slot", "value", "weight", *names]
        yield pa.record_batch([*keys, *row_terms], columns).filter(
            batch["value"].is_valid()
        )
        keys = [
            np.arange(len(point)),
            pa.nulls(len(point), pa.string()),
            np.zeros(len(point)),
        ]
        yield pa.record_batch(
            [*keys, loss, residuals @ x, *(weighted_x.T @ x)], columns
        )


def _partial_schur_complement(
    names: list[str], cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's Schur complement contribution, augmented with loss and gradient."""
    system = np.zeros((len(names), len(names)))
    for batch in batches:
        sums = np.column_stack([batch[name] for name in names])
        slots = np.asarray(batch["slot"].fill_null(-1))
        weights = np.asarray(batch["weight"])
        system[0, 0] += sums[:, 0].sum() + weights @ weights / (2 * cost)
        system[slots[slots >= 0] + 2, 1:] += sums[slots >= 0, 1:]
        sums[:, 1] += weights / cost
        wide_sums = sums[slots < 0, 1:]
        system[1:, 1:] -= wide_sums.T / (wide_sums[:, -1] + 1 / cost) @ wide_sums
    yield pa.record_batch({"cell": np.arange(system.size), "x": system.ravel()})
