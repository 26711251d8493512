"""Evaluation metrics for any number of models, folds or segments in a single query.

A scored table has a 0/1 ``label``, a 0/1 ``prediction`` and a ``score`` that ranks the rows. Class
1 is positive. Each function takes the columns to group ``by``; a group may be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from twofold.functions.scores import (
    CONFUSION_CELLS,
    CONFUSION_COUNTS,
    METRICS,
    RATIO_COLUMNS,
    safe_divide,
)
from twofold.functions.sql import literal
from twofold.operators.ordering import BAND, assign_range_bands, running_totals

SUMMARY_DECIMALS = 9

_CLASS_COUNTS = (
    "count_if(label = 1 AND score IS NOT NULL) AS n_positive",
    "count_if(label = 0 AND score IS NOT NULL) AS n_negative",
)
_AUC = "try_divide(wins, DOUBLE(n_positive) * n_negative) AS roc_auc"


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn``. Also supports streaming DataFrames."""
    return scored.groupBy(*by).agg(*map(expr, CONFUSION_COUNTS))


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for all four ``label`` and ``prediction`` pairs, including zero counts."""
    return confusion_matrix_from_counts(confusion_counts(scored, by), by)


def confusion_matrix_from_counts(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the confusion matrix from precomputed confusion counts."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, n_rows)"
    return counts.selectExpr(*by, stack_expr)


def threshold_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts with ``accuracy``, ``precision``, ``recall`` and ``f1``."""
    return confusion_counts(scored, by).selectExpr("*", *RATIO_COLUMNS)


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``roc_auc`` (null if a class is absent).

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. Pairs are counted without being materialized: first among equal scores, then
    within score bands, then across bands. The ``totals`` columns are also summed per group.
    """
    sum_exprs = [f"sum({name}) AS {name}" for name in totals]
    per_score = scored.groupBy(*by, "score").agg(
        *map(expr, [*_CLASS_COUNTS, *sum_exprs])
    )
    return auc_from_counts(per_score, by, totals)


def counts_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_positive`` and ``n_negative`` for each distinct ``score``."""
    return scored.groupBy(*by, "score").agg(*map(expr, _CLASS_COUNTS))


def auc_from_counts(
    per_score: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from precomputed class counts per score."""
    sum_exprs = [f"sum({name}) AS {name}" for name in totals]
    per_score = per_score.selectExpr("*", "0.5D * n_positive * n_negative AS wins")
    per_band = _merge_score_ranges(
        assign_range_bands(per_score, by, ["score"]), [*by, BAND], "score", sum_exprs
    )
    return auc_from_bands(per_band, by, totals)


def auc_from_bands(
    per_band: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from ascending score bands with class counts and within-band ``wins``."""
    sum_exprs = [f"sum({name}) AS {name}" for name in totals]
    return _merge_score_ranges(per_band, by, BAND, sum_exprs).selectExpr(
        *by,
        *totals,
        "nvl(n_positive, 0) AS n_positive",
        "nvl(n_negative, 0) AS n_negative",
        _AUC,
    )


def estimate_roc_auc(
    scored: DataFrame, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``3 / points`` from a curve downsampled to ``points``.

    Each class is reduced to evenly spaced quantiles in one scan, so raw scores are not shuffled.
    """
    points_per_class = points // 2
    probabilities = literal(
        [(i + 0.5) / points_per_class for i in range(points_per_class)]
    )
    downsampled = (
        scored.groupBy(*by, "label")
        .agg(
            expr("count(score) AS n_rows"),
            expr(
                f"approx_percentile(score, {probabilities}, {5 * points}) AS quantiles"
            ),
        )
        .selectExpr(*by, "label", "n_rows", "posexplode(quantiles) AS (step, score)")
        .groupBy(*by, "score")
        .agg(
            *map(expr, _CLASS_COUNTS),
            expr("sum(IF(step = 0 AND label = 1, n_rows, 0)) AS positives"),
            expr("sum(IF(step = 0 AND label = 0, n_rows, 0)) AS negatives"),
        )
        .selectExpr("*", "0.5D * n_positive * n_negative AS wins")
    )
    sum_exprs = ["sum(positives) AS positives", "sum(negatives) AS negatives"]
    return (
        _merge_score_ranges(downsampled, by, "score", sum_exprs)
        .selectExpr(*by, "positives", "negatives", _AUC)
        .withColumnsRenamed({"positives": "n_positive", "negatives": "n_negative"})
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC ``point`` per distinct score, with counts and rates at that ``threshold``."""
    return _cumulative_counts_by_score(scored, by).selectExpr(
        *by,
        "point",
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, all_tp) AS tpr",
        "try_divide(fp, all_fp) AS fpr",
    )


def best_thresholds(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``threshold`` that maximizes ``f1``, breaking ties by the highest score."""
    # Encode F1 / 2 as two base-2**62 digits, enough to distinguish any two ratios of 62-bit counts.
    base, denom = f"{2**62}BD", "(tp + fp + all_tp)"
    f1_digits = f"tp * {base} DIV {denom}, tp * {base} % {denom} * {base} DIV {denom}"
    candidate = f"struct(score AS threshold, 2 * tp / {denom} AS f1)"
    best = expr(f"max_by({candidate}, struct({f1_digits}, score)) AS best")
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(best)
        .select(*by, "best.*")
    )


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), rank_by: str = "score"
) -> DataFrame:
    """Compute the confusion counts and all five metrics in one scan.

    ``roc_auc`` ranks by the ``rank_by`` expression and excludes rows where it is null.
    """
    indicators = [
        f"CAST({cond} AS INT) AS {name}" for name, cond in CONFUSION_CELLS.items()
    ]
    with_indicators = scored.selectExpr(
        *by, "label", f"{rank_by} AS score", *indicators
    )
    return (
        roc_auc(with_indicators, by, totals=list(CONFUSION_CELLS))
        .fillna(0, list(CONFUSION_CELLS))
        .selectExpr(*by, *CONFUSION_CELLS, *RATIO_COLUMNS, "roc_auc")
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support, with one ``entry`` per class.

    Additional entries hold the accuracy and the macro and weighted averages.
    """
    return report_from_counts(confusion_counts(scored, by), by)


def report_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the classification report from precomputed confusion counts."""

    def metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide(tp, f"{tp} + {fp}"),
            safe_divide(tp, f"{tp} + {fn}"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    neg = metric_exprs("tn", "fn", "fp")
    pos = metric_exprs("tp", "fp", "fn")
    total = "tp + fp + tn + fn"
    metric_pairs = list(zip(neg, pos))
    weighted = [
        safe_divide(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
        for a, b in metric_pairs
    ]
    entries = {
        "0": [*neg, "tn + fp"],
        "1": [*pos, "tp + fn"],
        "accuracy": ["NULL", "NULL", safe_divide("tp + tn", total), total],
        "macro avg": [*(f"({a} + {b}) / 2" for a, b in metric_pairs), total],
        "weighted avg": [*weighted, total],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return counts.selectExpr(
        *by,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each metric's mean and population standard deviation across folds, ignoring nulls."""
    return (
        fold_metrics.unpivot(list(by), list(METRICS), "metric", "value")
        .groupBy(*by, "metric")
        .agg(
            expr("CAST(count(value) AS INT) AS n_folds"),
            expr(f"round(avg(value), {SUMMARY_DECIMALS}) AS mean"),
            expr(f"round(stddev_pop(value), {SUMMARY_DECIMALS}) AS deviation"),
        )
    )


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    measures = {"point": "1L", "tp": "n_positive", "fp": "n_negative"}
    return running_totals(counts_by_score(scored, by), by, [desc("score")], measures)


def _merge_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order: str, sum_exprs: Sequence[str]
) -> DataFrame:
    """Merge each group's ordered score ranges, adding cross-range concordant pairs to ``wins``."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        score_ranges.withColumn("beaten", F.sum("n_negative").over(preceding))
        .groupBy(*by)
        .agg(
            expr("sum(n_positive) AS n_positive"),
            expr("sum(n_negative) AS n_negative"),
            expr("sum(wins + DOUBLE(n_positive) * coalesce(beaten, 0)) AS wins"),
            *map(expr, sum_exprs),
        )
    )
