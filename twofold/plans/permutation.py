"""Permutation feature importance for any fitted classifier (Breiman, 2001)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, xxhash64

from twofold.functions.sql import literal, quote, quote_identifiers
from twofold.models.classifier import FittedClassifier
from twofold.operators.ordering import with_position
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import DRAW, SEED, with_random_draw
from twofold.plans.bulk_auc import compute_band_boundaries, roc_auc_by_series

VARIANTS_PER_TASK = 2**23

# Round scores so identical rows tie despite floating-point differences between batches.
_ROUNDED_SCORE = "rint(score * 1e10) AS score"


def permutation_importance(
    models: Mapping[str, FittedClassifier],
    labelled_df: DataFrame,
    roles: ColumnRoles,
    n_repeats: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in AUC per ``model`` and ``feature`` when that feature is permuted.

    ``importance`` and ``deviation`` are the mean and population standard deviation of the drop from
    ``baseline_auc`` across repeats. ``position`` ranks a model's features, breaking ties by name.
    """
    variants_df = build_permuted_variants(labelled_df, roles, n_repeats, seed)
    aucs_df = _variant_aucs(models, labelled_df, variants_df, roles, n_repeats)
    model_window = Window.partitionBy("model")
    baseline_auc = expr("max(IF(feature IS NULL, roc_auc, NULL))").over(model_window)
    rank = row_number().over(model_window.orderBy(desc("importance"), "feature"))
    return (
        aucs_df.withColumn("n_test", expr("n_positive + n_negative"))
        .withColumn("baseline_auc", baseline_auc)
        .filter("feature IS NOT NULL")
        .groupBy("model", "feature", "n_test", "baseline_auc")
        .agg(
            expr("avg(baseline_auc - roc_auc) AS importance"),
            expr("stddev_pop(baseline_auc - roc_auc) AS deviation"),
        )
        .withColumn("position", rank)
        .selectExpr(
            "model", "feature", "position", "* EXCEPT (model, feature, position)"
        )
    )


def _variant_aucs(
    models: Mapping[str, FittedClassifier],
    labelled_df: DataFrame,
    variants_df: DataFrame,
    roles: ColumnRoles,
    n_repeats: int,
) -> DataFrame:
    """Compute the AUC per ``model``, ``feature`` and repeat, encoded together as a series ID."""
    features = literal([None, *roles.features])
    series_per_model = (len(roles.features) + 1) * n_repeats
    variant_expr = (
        f"nvl(array_position({features}, _feature) - 1, 0) * {n_repeats} + _repeat - 1"
    )
    label_expr = f"{quote(roles.label)} AS label"
    n_rows = labelled_df.count()
    score_dfs = []
    boundaries = []
    for model in models.values():
        series_expr = f"INT({len(boundaries)} + {variant_expr}) AS series"
        score_dfs.append(
            model.transform(variants_df).selectExpr(
                series_expr, label_expr, _ROUNDED_SCORE
            )
        )
        baseline_df = model.transform(roles.select(labelled_df)).selectExpr(
            _ROUNDED_SCORE
        )
        boundaries += [compute_band_boundaries(baseline_df, n_rows)] * series_per_model
    return roc_auc_by_series(reduce(DataFrame.union, score_dfs), boundaries).selectExpr(
        f"{literal(list(models))}[INT(series DIV {series_per_model})] AS model",
        f"{features}[INT(series % {series_per_model} DIV {n_repeats})] AS feature",
        "* EXCEPT (series)",
    )


def build_permuted_variants(
    labelled_df: DataFrame, roles: ColumnRoles, n_repeats: int, seed: int
) -> DataFrame:
    """Return the original rows plus a copy per ``_repeat`` with each ``_feature`` permuted.

    Each repeat joins every row to the row of the same rank in another random ordering. All permuted
    values come from that partner row, so rows are shuffled once per repeat rather than per feature.
    """
    replicated_df = with_random_draw(
        roles.select(labelled_df), roles.key, seed
    ).selectExpr(
        DRAW,
        f"struct({', '.join(quote_identifiers([*roles.features, roles.label]))}) AS own",
        f"explode(sequence(0, {n_repeats})) AS _repeat",
    )
    ranked_df = with_position(
        replicated_df, ["_repeat"], [xxhash64(DRAW, "_repeat"), DRAW]
    )
    permuted_df = ranked_df.filter("_repeat > 0").selectExpr(
        "position", "_repeat", "own AS partner"
    )
    feature_exprs = (
        f"IF(_feature = {literal(name)}, partner.{column}, own.{column}) AS {column}"
        for name, column in zip(roles.features, quote_identifiers(roles.features))
    )
    # Size the partitions by the row count after the explode. The final coalesce moves no rows, but
    # keeps scoring out of this codegen stage, whose method would grow too large to be compiled.
    n_cores = labelled_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = (
        permuted_df.count() * len(roles.features) // (n_cores * VARIANTS_PER_TASK) + 1
    )
    return (
        ranked_df.filter("_repeat = 0")
        .select("position", "own")
        .join(permuted_df, "position")
        .repartition(tasks_per_core * n_cores, "position", "_repeat")
        .selectExpr("*", f"explode({literal([None, *roles.features])}) AS _feature")
        .filter("_feature IS NOT NULL OR _repeat = 1")
        .selectExpr("_feature", "_repeat", f"own.{quote(roles.label)}", *feature_exprs)
        .coalesce(tasks_per_core * n_cores)
    )
