"""Extract scores and predicted classes from the per-class arrays or vectors in prediction logs."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from twofold.functions.scores import positive_class_element
from twofold.functions.sql import literal
from twofold.functions.values import is_binary

_POSITIVE_PROBABILITY = positive_class_element("probability")
_POSITIVE_RAW_SCORE = positive_class_element("raw_prediction")


def with_positive_probability(df: DataFrame) -> DataFrame:
    """Add ``positive_probability``, the class 1 element of ``probability``, or null."""
    return _vectors_to_arrays(df).withColumn(
        "positive_probability", expr(_POSITIVE_PROBABILITY)
    )


def with_prediction(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction`` if missing: 1 when the class 1 probability is at least ``threshold``.

    Rows with a null ``probability`` fall back to the sign of the raw score.
    """
    df = _vectors_to_arrays(df)
    if "prediction" in df.columns:
        return df
    is_positive = f"IF(probability IS NULL, {_raw_score_expr(df)} > 0, {_POSITIVE_PROBABILITY} >= {literal(threshold)})"
    return df.withColumn("prediction", expr(f"CAST({is_positive} AS INT)"))


def select_valid_scores(df: DataFrame) -> DataFrame:
    """Return rows valid for evaluation, with scalar ``score``, ``probability`` and ``prediction``.

    The score is the class 1 probability, or the raw score when ``probability`` is null.
    """
    score_expr = (
        f"IF(probability IS NULL, {_raw_score_expr(df)}, {_POSITIVE_PROBABILITY})"
    )
    return (
        with_prediction(df)
        .withColumns(
            {"score": expr(score_expr), "probability": expr(_POSITIVE_PROBABILITY)}
        )
        .filter(f"{is_binary('label')} AND score IS NOT NULL")
    )


def select_valid_raw_scores(df: DataFrame) -> DataFrame:
    """Use the raw score as ``score`` and keep rows with a binary label and a non-null score."""
    scored_df = _vectors_to_arrays(df).withColumn("score", expr(_POSITIVE_RAW_SCORE))
    return scored_df.filter(f"{is_binary('label')} AND score IS NOT NULL")


def _raw_score_expr(df: DataFrame) -> str:
    return _POSITIVE_RAW_SCORE if "raw_prediction" in df.columns else "DOUBLE(NULL)"


def _vectors_to_arrays(df: DataFrame) -> DataFrame:
    vector_cols = [
        field.name
        for field in df.schema
        if field.name in ("probability", "raw_prediction")
        and isinstance(field.dataType, VectorUDT)
    ]
    return df.withColumns({name: vector_to_array(col(name)) for name in vector_cols})
