"""Data profiling: value counts, cardinality, medians and ML task inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from twofold.functions.sql import literal, quote_identifiers
from twofold.functions.values import as_category, as_number, without_nan
from twofold.operators.cleaning import nan_to_null, require_columns
from twofold.operators.ordering import with_position
from twofold.sources.tables import create_small_table

MAX_CLASSES = 20


def preview(table: DataFrame, order: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows sorted by ``order``, with a one-based ``position``."""
    head_df = nan_to_null(table).orderBy(*quote_identifiers(order)).limit(n_rows)
    entry = f"struct(struct({', '.join(quote_identifiers(order))}) AS place, struct(*) AS record)"
    return (
        head_df.selectExpr(f"sort_array(collect_list({entry})) AS entries")
        .selectExpr("posexplode(entries)")
        .selectExpr("pos + 1 AS position", "col.record.*")
    )


def category_counts(
    table: DataFrame,
    columns: Sequence[str],
    upper_case: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``feature`` (index into ``columns``) and non-null ``value`` (as a string)."""
    require_columns(table, columns)
    exprs = ", ".join(
        as_category(table.schema[name], name in upper_case) for name in columns
    )
    return (
        table.selectExpr(*by, f"posexplode(array({exprs})) AS (feature, value)")
        .filter("value IS NOT NULL")
        .groupBy(*by, "feature", "value")
        .agg(F.expr("count(*) AS n_rows"))
    )


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, ranked by descending count in ``position``."""
    counts = category_counts(table, columns)
    return with_position(counts, ["feature"], [desc("n_rows"), "value"]).selectExpr(
        f"{literal(columns)}[feature] AS column_name", "value", "n_rows", "position"
    )


def unseen_categories(
    train_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    upper_case: Sequence[str] = (),
) -> DataFrame:
    """Return categories in ``new_df`` but not in ``train_df``, which would be encoded as zeros."""
    train_counts = category_counts(train_df, columns, upper_case)
    return (
        category_counts(new_df, columns, upper_case)
        .join(train_counts, ["feature", "value"], "left_anti")
        .selectExpr(
            f"{literal(columns)}[feature] AS feature",
            "value",
            "n_rows",
            f"try_divide(n_rows, {new_df.count()}L) AS share",
        )
    )


def count_distinct(table: DataFrame) -> dict[str, int]:
    """Return each column's exact distinct count, excluding null and NaN, in one shuffle."""
    # Unpivot to one struct per row and column, with a field per data type to preserve value types.
    dtypes = list(dict.fromkeys(dtype for _, dtype in table.dtypes))
    structs = []
    for position, field in enumerate(table.schema):
        field_type = field.dataType.simpleString()
        exprs = [
            without_nan(field) if t == field_type else f"CAST(NULL AS {t})"
            for t in dtypes
        ]
        struct_fields = ", ".join(
            f"{expr} AS v{index}" for index, expr in enumerate(exprs)
        )
        structs.append(f"struct({position} AS position, {struct_fields})")
    counts = dict(
        table.selectExpr(f"inline(array({', '.join(structs)}))")
        .filter(" OR ".join(f"v{index} IS NOT NULL" for index in range(len(dtypes))))
        .distinct()
        .groupBy("position")
        .count()
        .collect()
    )
    return {
        name: counts.get(position, 0) for position, name in enumerate(table.columns)
    }


def estimate_distinct(table: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Return ``n_values`` and a HyperLogLog ``n_distinct_estimate`` for each column.

    Raw values are not shuffled. The standard error is about ``1.04 / 2 ** (sketch_bits / 2)``, or
    0.6% by default.
    """
    structs = []
    for field in table.schema:
        value = without_nan(field)
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {sketch_bits})"
        structs.append(
            f"""named_struct('column_name', {literal(field.name)}, 'n_values', count({value}),
                'n_distinct_estimate', least(count({value}), hll_sketch_estimate({sketch})))"""
        )
    return table.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def estimate_medians(
    table: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return a ``median_estimate`` per ``feature``, within a relative ``rank_error``."""
    require_columns(table, columns)
    structs = [
        f"""named_struct('feature', {literal(name)}, 'n_values', count({value}),
            'n_missing', count(*) - count({value}),
            'median_estimate', approx_percentile({value}, 0.5, {round(1 / rank_error)}))"""
        for name, value in zip(columns, map(as_number, columns))
    ]
    return table.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def infer_task_type(data_type: DataType, n_distinct: int) -> str:
    """Infer 'classification', 'regression' or 'error' from a target's type and cardinality.

    A low-cardinality numeric column could be categorical or continuous, and a high-cardinality
    string column probably holds identifiers, so both return 'error' for manual review.
    """
    class_limit = MAX_CLASSES if isinstance(data_type, StringType | BooleanType) else 2
    if n_distinct <= class_limit:
        return "classification"
    is_continuous = isinstance(data_type, NumericType) and n_distinct > MAX_CLASSES
    return "regression" if is_continuous else "error"


def infer_tasks(table: DataFrame) -> DataFrame:
    """Return each column's ``n_distinct`` and the ``task`` inferred if it were the target."""
    tasks = [
        (name, n_distinct, infer_task_type(table.schema[name].dataType, n_distinct))
        for name, n_distinct in count_distinct(table).items()
    ]
    return create_small_table(
        table.sparkSession, tasks, "column_name STRING, n_distinct BIGINT, task STRING"
    )
