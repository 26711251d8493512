"""Base classes for all classifiers: training a ``Learner`` produces a ``Scorer``."""

from __future__ import annotations

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from twofold.functions.scores import sigmoid
from twofold.functions.sql import literal, quote_identifiers
from twofold.models.matrix import Matrix, matrices_by_fit
from twofold.models.training import TrainingSet
from twofold.operators.encoding import CODES, NUMBERS, FeatureLayout
from twofold.operators.fits import FIT
from twofold.runtime.tasks import ship_package


class Scorer(ABC):
    """Trained model parameters for all fits. By default, scores are the log-odds of class 1."""

    @abstractmethod
    def with_score(self, encoded: DataFrame, name: str) -> DataFrame:
        """Add a ranking score column, using the model for each row's ``_fit``."""

    def probability(self, score: str) -> str:
        """Return a SQL expression for the probability of class 1."""
        return sigmoid(score)

    def is_positive(self, score: str) -> str:
        """Return a SQL expression that is true when class 1 is predicted."""
        return f"{score} > 0"

    def importances(self, fit: int) -> np.ndarray | None:
        """Return each feature slot's share of the model's total gain, or None if unsupported."""
        return None

    def only(self, fit: int) -> Self:
        """Return a scorer for one fit. Parameters must be in dicts or DataFrames keyed by fit."""
        return _select_fit_state(self, fit)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Replace the encoded features with ``score``, ``probability`` and ``prediction``."""
        outputs = {name: expr(value) for name, value in self.outputs("_score").items()}
        scored = self.with_score(encoded, "_score").withColumns(outputs)
        return scored.drop("_score", FIT, NUMBERS, CODES)

    def outputs(self, score: str) -> dict[str, str]:
        """Return the SQL expressions for the three output columns."""
        return {
            "score": score,
            "probability": self.probability(score),
            "prediction": f"CAST({self.is_positive(score)} AS INT)",
        }


class VotingScorer(Scorer):
    """A model whose score is already the probability of class 1."""

    def probability(self, score: str) -> str:
        return score

    def is_positive(self, score: str) -> str:
        return f"{score} > 0.5D"


class Learner(ABC):
    """A classifier's hyperparameters, defined as a frozen dataclass."""

    @abstractmethod
    def train(self, data: TrainingSet) -> Scorer:
        """Train one model for each fit in the training set."""

    @classmethod
    def train_each(
        cls, learners: Sequence[Self], data: TrainingSet
    ) -> Iterator[dict[Self, Scorer]]:
        """Train learners and yield scorers as they finish. Overrides share passes over the data."""
        for learner in learners:
            yield {learner: learner.train(data)}


def score_with_models(
    scorers: Mapping[Any, Scorer], encoded: DataFrame, key_col: str
) -> DataFrame:
    """Score with several models in one scan, returning a row per input row and ``scorers`` key."""
    passthrough_cols = [
        name for name in encoded.columns if name not in (FIT, NUMBERS, CODES)
    ]
    structs = []
    for i, (key, scorer) in enumerate(scorers.items()):
        encoded = scorer.with_score(encoded, f"_score_{i}")
        fields = {key_col: literal(key), **scorer.outputs(f"_score_{i}")}
        structs.append(
            f"struct({', '.join(f'{v} AS {name}' for name, v in fields.items())})"
        )
    return encoded.selectExpr(
        *quote_identifiers(passthrough_cols), f"inline(array({', '.join(structs)}))"
    )


def batch_compute_column(
    spark: SparkSession,
    compute: Callable[[Any, Matrix], np.ndarray],
    parameters: Mapping[int, Any] | Broadcast,
    layouts: Mapping[int, FeatureLayout],
) -> Column:
    """Return a column of ``compute(parameters[fit], matrix)`` over Arrow batches of encoded rows."""
    ship_package(spark)

    def evaluate(fits: pa.Array, numbers: pa.Array, codes: pa.Array) -> pa.Array:
        params_by_fit = (
            parameters.value if isinstance(parameters, Broadcast) else parameters
        )
        results = np.empty(len(fits))
        for fit, rows, matrix in matrices_by_fit(fits, numbers, codes, layouts):
            results[rows] = compute(params_by_fit[fit], matrix)
        return pa.array(results)

    return arrow_udf(evaluate, "double")(FIT, NUMBERS, CODES)


def normalize_to_unit_sum(values: np.ndarray) -> np.ndarray:
    """Scale values to sum to 1 along the last axis, leaving all-zero slices unchanged."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def _select_fit_state(state: Any, fit: int) -> Any:
    if dataclasses.is_dataclass(state):
        return type(state)(
            **{
                name: _select_fit_state(value, fit)
                for name, value in vars(state).items()
            }
        )
    if isinstance(state, DataFrame):
        return state.filter(col(FIT if FIT in state.columns else "fit") == fit)
    if isinstance(state, tuple):
        return tuple(_select_fit_state(value, fit) for value in state)
    return {fit: state[fit]} if isinstance(state, dict) else state
