"""A ``pyspark.ml`` stage that combines an encoder and a learner to predict from raw columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from twofold.models.base import Learner, Scorer
from twofold.models.training import TrainingSet
from twofold.operators.encoding import Encoder, Encoding
from twofold.operators.roles import ColumnRoles
from twofold.runtime.stages import FittedStage, Stage


@dataclass(eq=False)
class Classifier(Stage):
    """Binary classifier. All labels must be 0 or 1. Uses the standard encoding by default."""

    roles: ColumnRoles
    learner: Learner
    encoder: Encoder | None = None

    def _fit(self, dataset: DataFrame) -> FittedClassifier:
        with TrainingSet.of_all_rows(dataset, self.roles, self.encoder) as data:
            return FittedClassifier(data.encoding, self.learner.train(data))


@dataclass(eq=False)
class FittedClassifier(FittedStage):
    """Fitted model whose ``transform`` adds ``score``, ``probability`` and ``prediction``."""

    encoding: Encoding
    scorer: Scorer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scorer.score(self.encoding.encode(dataset))
