"""Feature drift metrics comparing new data with the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from twofold.functions.sql import typed_array, literal
from twofold.functions.values import as_category, as_number
from twofold.operators.cleaning import require_columns
from twofold.operators.numbers import exact_quantiles
from twofold.operators.roles import ColumnRoles
from twofold.runtime.storage import checkpoint

N_BUCKETS = 10
MIN_BUCKET_FRACTION = 1e-4

_MISSING, _UNKNOWN = "'missing'", "'unknown'"


def population_stability(
    train_df: DataFrame, new_df: DataFrame, roles: ColumnRoles, by: str
) -> DataFrame:
    """Compute the population stability index (PSI) per ``by`` and ``feature``.

    Returns ``n_rows``, ``n_missing`` and ``psi``. Numeric features are bucketed at the exact
    training deciles. Each training category has its own bucket, unseen categories share one, and
    null and NaN share another. Bucket fractions are floored at ``MIN_BUCKET_FRACTION``. Both
    DataFrames are aggregated to counts before the join.
    """
    require_columns(new_df, [by, *roles.features])
    splits = exact_quantiles(train_df, roles.numeric, N_BUCKETS)
    n_train = train_df.count()
    train_counts_df = _bucket_counts(train_df, roles, splits)
    new_counts_df = _bucket_counts(new_df, roles, splits, by)

    expected_df = train_counts_df.selectExpr(
        "feature", "bucket", f"count / {n_train} AS share"
    )
    bucket_expr = (
        f"IF(share IS NULL AND bucket != {_MISSING}, {_UNKNOWN}, bucket) AS bucket"
    )
    actual_df = new_counts_df.join(expected_df, ["feature", "bucket"], "left")
    # A bucket absent from the new data only affects PSI if its training fraction exceeds
    # MIN_BUCKET_FRACTION, which bounds the number of zero-count rows to add.
    large_buckets_df = expected_df.filter(
        f"share > {literal(MIN_BUCKET_FRACTION)}"
    ).selectExpr("*", "0L AS count")
    zero_counts_df = (
        new_counts_df.select(by, "feature").distinct().join(large_buckets_df, "feature")
    )
    buckets_df = (
        actual_df.selectExpr(by, "feature", bucket_expr, "share", "count")
        .unionByName(zero_counts_df)
        .groupBy(by, "feature", "bucket", "share")
        .agg(expr("sum(count) AS count"))
    )
    # Each row is in exactly one bucket per feature, so any feature gives the row count per period.
    period_counts_df = (
        new_counts_df.filter(f"feature = {literal(roles.features[0])}")
        .groupBy(col(by).alias("_period"))
        .agg(expr("sum(count) AS n_rows"))
    )
    actual, expected = (
        f"greatest({s}, {literal(MIN_BUCKET_FRACTION)})"
        for s in ("count / n_rows", "share")
    )
    return (
        buckets_df.join(period_counts_df, col(by).eqNullSafe(col("_period")))
        .groupBy(by, "feature", "n_rows")
        .agg(
            expr(f"sum(IF(bucket = {_MISSING}, count, 0)) AS n_missing"),
            expr(f"sum(({actual} - {expected}) * ln({actual} / {expected})) AS psi"),
        )
    )


def _bucket_counts(
    table: DataFrame, roles: ColumnRoles, splits: dict[str, list[float]], *keys: str
) -> DataFrame:
    """Count rows per ``keys``, ``feature`` and ``bucket``, checkpointing to avoid recomputation.

    Feature and bucket names are added after aggregation to avoid building strings for every value.
    """

    def count_by_bucket(
        columns: Sequence[str], array_expr: str, bucket_expr: str
    ) -> DataFrame:
        feature_expr = (
            f"{typed_array(map(literal, columns), 'STRING')}[_place] AS feature"
        )
        return (
            table.selectExpr(*keys, f"posexplode({array_expr}) AS (_place, _value)")
            .groupBy(*keys, "_place", expr(f"{bucket_expr} AS bucket"))
            .count()
            .selectExpr(
                *keys,
                feature_expr,
                f"coalesce('=' || bucket, {_MISSING}) AS bucket",
                "count",
            )
        )

    numeric_array = typed_array(map(as_number, roles.numeric), "DOUBLE")
    category_exprs = (
        as_category(table.schema[c], c in roles.upper_case) for c in roles.categorical
    )
    numeric_df = count_by_bucket(
        roles.numeric,
        numeric_array,
        _bucket_index_expr([splits[c] for c in roles.numeric]),
    )
    categorical_df = count_by_bucket(
        roles.categorical, typed_array(category_exprs, "STRING"), "_value"
    )
    return checkpoint(numeric_df.union(categorical_df))


def _bucket_index_expr(splits: list[list[float]]) -> str:
    """Build a SQL expression counting the ``splits[_place]`` below ``_value`` (null if missing).

    All features share these comparisons. Repeating them per feature would make the generated
    method too large for the JVM to compile.
    """
    kth_splits = (
        [edges[k] if edges else math.inf for edges in splits]
        for k in range(N_BUCKETS - 1)
    )
    return " + ".join(
        f"INT(_value > get({literal(bounds)}, _place))" for bounds in kth_splits
    )
