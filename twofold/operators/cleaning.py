"""Data cleaning helpers for dropping columns, deduplicating rows and normalising values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from twofold.functions.sql import quote
from twofold.functions.values import without_nan


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"the table lacks the columns {missing_cols}; it has {df.columns}"
        )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising if any are missing so a typo cannot leave an ID column as a feature."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_if_present(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def count_non_missing(df: DataFrame) -> dict[str, int]:
    """Count the non-null, non-NaN values in each column in a single scan."""
    counts_df = df.selectExpr(*(f"count({without_nan(field)})" for field in df.schema))
    return dict(zip(df.columns, counts_df.first()))


def drop_empty_columns(
    df: DataFrame, non_missing_counts: dict[str, int] | None = None
) -> DataFrame:
    """Drop columns that are entirely null or NaN. Pass ``non_missing_counts`` to skip the scan."""
    non_missing_counts = non_missing_counts or count_non_missing(df)
    return df.drop(*(name for name, count in non_missing_counts.items() if count == 0))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.selectExpr(*(f"{without_nan(f)} AS {quote(f.name)}" for f in df.schema))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns after converting NaN to null."""
    return nan_to_null(df).distinct()


def upper_case(df: DataFrame, *columns: str) -> DataFrame:
    """Upper-case string columns using full Unicode case mapping, without trimming."""
    require_columns(df, columns)
    return df.withColumns({name: upper(quote(name)) for name in columns})
