"""SQL expressions that convert columns to numeric, categorical or label values."""

from __future__ import annotations

from typing import Any

from pyspark.sql.types import BooleanType, DoubleType, FloatType, StructField

from twofold.functions.sql import literal, quote


def without_nan(field: StructField) -> str:
    """Replace NaN with null so that missing values have a single representation."""
    column = quote(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return f"IF(isnan({column}), NULL, {column})"
    return column


def as_number(name: str) -> str:
    """Cast the column to double, replacing NaN with null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def as_category(field: StructField, upper_case: bool = False) -> str:
    """Cast the column to string without trimming. Booleans become 'True' and 'False'."""
    expression = f"CAST({without_nan(field)} AS STRING)"
    if isinstance(field.dataType, BooleanType):
        expression = f"CASE {quote(field.name)} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"upper({expression})" if upper_case else expression


def one_vs_rest(name: str, positive_class: Any) -> str:
    """Encode values equal to ``positive_class`` as 1 and all others, including null, as 0."""
    return f"CAST({quote(name)} <=> {literal(positive_class)} AS INT)"


def is_binary(name: str) -> str:
    """Build a predicate for a valid binary label (0 or 1). Null labels evaluate to null."""
    return f"{quote(name)} IN (0, 1)"
