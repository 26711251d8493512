"""Summaries of fitted classifiers, with at most one row per encoded feature or tree node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.models.classifier import FittedClassifier
from twofold.models.descent import OptimizationResult
from twofold.operators.fits import FULL_FIT
from twofold.sources.tables import create_small_table


def feature_importances(
    spark: SparkSession, model: FittedClassifier, top_n: int | None = None
) -> DataFrame:
    """Rank features by descending ``importance``, then name; empty if the model reports none."""
    importances = model.scorer.importances(FULL_FIT)
    pairs = (
        []
        if importances is None
        else zip(_slot_names(spark, model), importances.tolist())
    )
    ranked = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))[:top_n]
    rows = [(position, *pair) for position, pair in enumerate(ranked, 1)]
    return create_small_table(
        spark, rows, "position INT, feature STRING, importance DOUBLE"
    )


def class_densities(spark: SparkSession, model: FittedClassifier) -> DataFrame:
    """Return the Gaussian naive Bayes parameters per observed class and encoded feature."""
    params = model.scorer.densities[FULL_FIT]
    names = _slot_names(spark, model)
    rows = [
        (label, name, prior, params.means[label, index], params.variances[label, index])
        for label, prior in enumerate(params.priors)
        if prior > 0
        for index, name in enumerate(names)
    ]
    schema = "label INT, feature STRING, prior DOUBLE, mean DOUBLE, variance DOUBLE"
    return create_small_table(spark, rows, schema)


def linear_weights(spark: SparkSession, model: FittedClassifier) -> DataFrame:
    """Return a logistic model's ``weight`` per encoded feature, plus an 'intercept' row."""
    rows = zip(
        [*_slot_names(spark, model), "intercept"],
        model.scorer.solutions[FULL_FIT].point,
    )
    return create_small_table(spark, rows, "feature STRING, weight DOUBLE")


def convergence(spark: SparkSession, solution: OptimizationResult) -> DataFrame:
    """Return the iteration count and convergence status of a logistic regression or SVM."""
    row = (solution.n_iterations, solution.converged)
    return create_small_table(spark, [row], "n_iterations INT, converged BOOLEAN")


def network_training(spark: SparkSession, model: FittedClassifier) -> DataFrame:
    """Return the epoch count and training loss of the fitted neural network."""
    network = model.scorer.networks[FULL_FIT]
    return create_small_table(
        spark, [(network.n_passes, network.loss)], "n_passes INT, loss DOUBLE"
    )


def tree_rules(spark: SparkSession, model: FittedClassifier) -> DataFrame:
    """Return a shallow tree's nodes. At node k, rows with feature <= threshold go to node 2k."""
    names = _slot_names(spark, model, "concat_ws('=', column_name, category)")
    rows = [
        (
            node,
            None if r.slot is None else names[r.slot],
            r.threshold,
            r.n_rows,
            r.n_positive,
        )
        for node, r in sorted(model.scorer.rules[FULL_FIT].items())
    ]
    schema = (
        "node INT, feature STRING, threshold DOUBLE, n_rows BIGINT, n_positive BIGINT"
    )
    majority_class_expr = "INT(2 * n_positive > n_rows) AS prediction"
    return create_small_table(spark, rows, schema).selectExpr("*", majority_class_expr)


def _slot_names(
    spark: SparkSession, model: FittedClassifier, name_expr: str = "feature"
) -> list[str]:
    slots_df = model.encoding.slots(spark).selectExpr("position", name_expr)
    return [name for _, name in sorted(slots_df.collect())]
