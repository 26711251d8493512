"""DeLong significance test for two models' AUCs on the same samples (DeLong et al., 1988)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from twofold.operators.joins import join_lookup
from twofold.operators.ordering import running_totals
from twofold.runtime.storage import checkpoint

CRITICAL_VALUE = 1.96


def compare_aucs(
    df: DataFrame, first_col: str, second_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compare the AUCs of two score columns against ``label`` within each group.

    Returns ``n_positive``, ``n_negative``, each column's ``<name>_auc``, the ``std_error`` of the
    difference and whether it is ``significant`` at the 5% level. A statistic is null if a class has
    too few samples to compute it. Pairs are counted with running totals and never materialized.
    """
    df = checkpoint(df.select(*group_cols, "label", first_col, second_col))
    score_counts_df = (
        df.unpivot([*group_cols, "label"], [first_col, second_col], "side", "score")
        .groupBy(*group_cols, "side", "score")
        .agg(expr("count_if(label = 1) AS ones"), expr("count_if(label = 0) AS zeros"))
    )
    sum_cols = {"positives": "ones", "negatives": "zeros"}
    cumulative_df = checkpoint(
        running_totals(score_counts_df, [*group_cols, "side"], ["score"], sum_cols)
    )
    for score_col in (first_col, second_col):
        placements_df = cumulative_df.filter(col("side") == score_col).selectExpr(
            *group_cols,
            f"score AS {score_col}",
            "negatives - zeros / 2 AS if_positive",
            "all_positives - positives + ones / 2 AS if_negative",
        )
        df = join_lookup(df, placements_df, [*group_cols, score_col]).selectExpr(
            *df.columns, f"IF(label = 1, if_positive, if_negative) AS {score_col}_wins"
        )

    def class_agg_expr(label: int, agg_func: str, value_expr: str) -> str:
        return f"{agg_func}({value_expr}) FILTER (WHERE label = {label})"

    diff_expr = f"{first_col}_wins - {second_col}_wins"
    n_pairs_expr = "DOUBLE(n_positive) * n_negative"
    totals_df = df.groupBy(*group_cols).agg(
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
        *(
            expr(class_agg_expr(1, "sum", f"{name}_wins")).alias(name)
            for name in (first_col, second_col)
        ),
        *(
            expr(class_agg_expr(label, "var_samp", diff_expr)).alias(f"spread_{label}")
            for label in (0, 1)
        ),
    )
    variance_terms = (
        "try_divide(spread_1, n_negative) + try_divide(spread_0, n_positive)"
    )
    return totals_df.selectExpr(
        *group_cols,
        "n_positive",
        "n_negative",
        *(
            f"try_divide({name}, {n_pairs_expr}) AS {name}_auc"
            for name in (first_col, second_col)
        ),
        f"sqrt(try_divide({variance_terms}, {n_pairs_expr})) AS std_error",
        f"abs({first_col}_auc - {second_col}_auc) > {CRITICAL_VALUE}D * std_error AS significant",
    )
