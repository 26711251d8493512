"""Model promotion: decide whether a retrained model should replace the production model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from twofold.functions.scores import log_loss
from twofold.functions.sql import quote
from twofold.models.classifier import FittedClassifier
from twofold.operators.evaluation import roc_auc
from twofold.plans.validation import with_model_name
from twofold.sources.tables import publish_stage, create_small_table


def promote_best_model(
    models: Mapping[str, FittedClassifier],
    test_df: DataFrame,
    label_col: str,
    folder: str,
) -> DataFrame:
    """Publish the model with the lowest log loss on ``test_df`` to ``folder``.

    The test data must be unseen by all models, and scores must be log-odds. The first model is
    chosen on a tie or an empty test set. An interrupted run leaves the previous model published.
    Returns one row per ``model`` with ``n_test``, ``log_loss``, ``roc_auc`` and ``is_published``.
    """
    spark = test_df.sparkSession
    loss_expr = log_loss("score", quote(label_col))
    exprs = f"{quote(label_col)} AS label", "score", f"{loss_expr} AS loss"
    score_dfs = [
        with_model_name(m.transform(test_df).selectExpr(*exprs), n)
        for n, m in models.items()
    ]
    metrics_df = roc_auc(
        reduce(DataFrame.union, score_dfs), ["model"], totals=["loss"]
    ).selectExpr(
        "model",
        "n_positive + n_negative",
        "loss / (n_positive + n_negative)",
        "roc_auc",
    )
    results = dict.fromkeys(models, (0, None, None)) | {
        r[0]: r[1:] for r in metrics_df.collect()
    }
    best_name = min(results, key=lambda name: results[name][1] or 0)
    publish_stage(spark, models[best_name], folder)
    return create_small_table(
        spark,
        [(name, *result, name == best_name) for name, result in results.items()],
        "model STRING, n_test BIGINT, log_loss DOUBLE, roc_auc DOUBLE, is_published BOOLEAN",
    )
