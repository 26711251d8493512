"""A shallow, interpretable decision tree, trained by ``pyspark.ml`` and scored in SQL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold.functions.sql import literal
from twofold.models.base import Learner, VotingScorer
from twofold.models.training import TrainingSet
from twofold.operators.encoding import CODES, NUMBERS, FeatureLayout
from twofold.operators.fits import FIT
from twofold.operators.splitting import SEED
from twofold.runtime.tasks import run_concurrently


@dataclass(frozen=True)
class Rule:
    """A tree node. Rows whose ``slot`` is at most ``threshold`` go left; a leaf has neither."""

    slot: int | None
    threshold: float | None
    n_rows: int
    n_positive: int

    @property
    def positive_share(self) -> float:
        """The fraction of the node's training rows in class 1."""
        return self.n_positive / self.n_rows


@dataclass(frozen=True)
class ShallowTree(Learner):
    """A Gini decision tree of limited ``depth`` that uses up to ``n_bins`` bins per feature."""

    depth: int = 5
    n_bins: int = 32
    seed: int = SEED

    def train(self, data: TrainingSet) -> RuleScorer:
        jobs = [partial(self._grow, data, fit) for fit in data.fits]
        return RuleScorer(
            data.layouts, dict(zip(data.fits, run_concurrently(data.spark, *jobs)))
        )

    def _grow(self, data: TrainingSet, fit: int) -> dict[int, Rule]:
        estimator = DecisionTreeClassifier(
            maxDepth=self.depth, maxBins=self.n_bins, seed=self.seed
        )
        model = estimator.fit(data.vectors(fit, data.layouts[fit].width))
        # Use the JVM model because PySpark exposes tree nodes only as text, without their counts.
        return dict(_extract_rules(model._call_java("rootNode"), 1))


@dataclass(frozen=True)
class RuleScorer(VotingScorer):
    """One tree per fit, keyed by node ID: the root is 1, and node k has children 2k and 2k + 1."""

    layouts: dict[int, FeatureLayout]
    rules: dict[int, dict[int, Rule]]

    def with_score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        return encoded_df.withColumn(
            output_col, expr(self.leaf_value("positive_share"))
        )

    def leaf_value(self, attribute: str) -> str:
        """Build a SQL expression for an attribute of the leaf that an encoded row reaches."""

        def build_expr(fit: int, node_id: int) -> str:
            rule = self.rules[fit][node_id]
            if rule.slot is None:
                return literal(float(getattr(rule, attribute)))
            condition = f"{_slot_value_expr(self.layouts[fit], rule.slot)} <= {literal(rule.threshold)}"
            return f"IF({condition}, {build_expr(fit, 2 * node_id)}, {build_expr(fit, 2 * node_id + 1)})"

        when_clauses = " ".join(
            f"WHEN {fit} THEN {build_expr(fit, 1)}" for fit in self.rules
        )
        return f"CASE {FIT} {when_clauses} END"


def _extract_rules(node, node_id: int) -> Iterator[tuple[int, Rule]]:
    counts = [round(count) for count in node.impurityStats().stats()]
    if node.numDescendants() == 0:
        yield node_id, Rule(None, None, sum(counts), sum(counts[1:]))
        return
    split = node.split()
    yield node_id, Rule(
        split.featureIndex(), split.threshold(), sum(counts), sum(counts[1:])
    )
    yield from _extract_rules(node.leftChild(), 2 * node_id)
    yield from _extract_rules(node.rightChild(), 2 * node_id + 1)


def _slot_value_expr(layout: FeatureLayout, slot: int) -> str:
    for index, (offset, size) in enumerate(zip(layout.offsets, layout.sizes)):
        if offset <= slot < offset + size:
            return f"DOUBLE({CODES}[{index}] = {slot - offset})"
    return f"{NUMBERS}[{slot}]"
