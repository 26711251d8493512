"""Encode a target column as a 0/1 label and separate rows with missing or invalid labels."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit

from twofold.functions.sql import quote, quote_identifiers
from twofold.functions.values import is_binary, one_vs_rest, without_nan
from twofold.operators.cleaning import require_columns
from twofold.operators.joins import join_lookup
from twofold.operators.ordering import with_position

MAX_INLINE_CLASSES = 100


def binarize_label(
    table: DataFrame, target: str, positive_class: Any, output: str = "label"
) -> DataFrame:
    """Add a label that is 1 where the target is exactly ``positive_class`` and 0 elsewhere."""
    require_columns(table, [target])
    return table.withColumn(output, expr(one_vs_rest(target, positive_class)))


def cast_label(table: DataFrame, target: str, output: str = "label") -> DataFrame:
    """Add the target cast to double, the label type that ``pyspark.ml`` expects."""
    require_columns(table, [target])
    return table.withColumn(output, expr(f"CAST({quote(target)} AS DOUBLE)"))


def encode_label(table: DataFrame, target: str, output: str = "code") -> DataFrame:
    """Add the target's zero-based index among its sorted distinct values, or -1 if missing."""
    require_columns(table, [target])
    target_expr = without_nan(table.schema[target])
    classes = (
        table.selectExpr(f"{target_expr} AS _class")
        .filter("_class IS NOT NULL")
        .distinct()
    )
    first_classes = [
        row[0] for row in classes.orderBy("_class").take(MAX_INLINE_CLASSES + 1)
    ]

    encoded = table.selectExpr("*", f"{target_expr} AS _class")
    if len(first_classes) <= MAX_INLINE_CLASSES:
        class_array = lit(first_classes).cast(f"array<{dict(table.dtypes)[target]}>")
        encoded = encoded.withColumn(
            "_place", array_position(class_array, expr("_class"))
        )
    else:
        lookup_df = with_position(classes, [], ["_class"]).withColumnRenamed(
            "position", "_place"
        )
        encoded = join_lookup(encoded, lookup_df, ["_class"])
    return (
        encoded.select(*quote_identifiers(table.columns), "_place")
        .withColumn(output, expr("CAST(coalesce(_place, 0) - 1 AS INT)"))
        .drop("_place")
    )


def filter_labelled(table: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    require_columns(table, [label])
    return table.filter(is_binary(label))


def filter_unlabelled(table: DataFrame, label: str) -> DataFrame:
    """The rows whose label is not 0 or 1, with a ``reason``: a missing or an invalid label."""
    require_columns(table, [label])
    reason = f"IF({without_nan(table.schema[label])} IS NULL, 'missing label', 'invalid label')"
    return table.filter(f"({is_binary(label)}) IS NOT TRUE").withColumn(
        "reason", expr(reason)
    )


def class_counts(table: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows`` for each ``label``."""
    return table.groupBy(expr(f"{quote(label)} AS label")).agg(
        expr("count(*) AS n_rows")
    )


def check_labels(table: DataFrame, label: str) -> DataFrame:
    """Return one row with class counts, missing and invalid counts, and a ``trainable`` flag."""
    require_columns(table, [label])
    return (
        table.selectExpr(f"{without_nan(table.schema[label])} AS label")
        .selectExpr(
            "count(*) AS n_rows",
            "count_if(label = 1) AS n_positive",
            "count_if(label = 0) AS n_negative",
            "count_if(label IS NULL) AS n_missing",
            "count_if(label NOT IN (0, 1)) AS n_invalid",
        )
        .selectExpr(
            "*",
            "try_divide(n_positive, n_positive + n_negative) AS positive_share",
            "n_positive > 0 AND n_negative > 0 AS trainable",
        )
    )
