"""Column roles of a DataFrame: the label, numeric features and categorical features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from twofold.functions.sql import literal, quote, quote_identifiers
from twofold.functions.values import as_category, as_number, without_nan
from twofold.operators import cleaning
from twofold.operators.cleaning import require_columns
from twofold.operators.labels import cast_label


@dataclass(frozen=True)
class ColumnRoles:
    """The label, feature and key columns used for training.

    ``key`` lists the columns that uniquely identify a row; leave it empty if duplicates are
    possible. ``upper_case`` lists the case-insensitive categorical features.
    """

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    upper_case: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        duplicates = sorted(
            {name for name in self.columns if self.columns.count(name) > 1}
        )
        if duplicates:
            raise ValueError(f"the columns {duplicates} have more than one role")

    @property
    def features(self) -> tuple[str, ...]:
        """Feature column names, numeric followed by categorical."""
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        """All key, feature and label column names."""
        return (*self.key, *self.features, self.label)

    def select(self, df: DataFrame) -> DataFrame:
        """Select the key, feature and label columns, raising an error if any are missing."""
        require_columns(df, self.columns)
        return df.selectExpr(*quote_identifiers(self.columns))


def infer_role_from_type(data_type: DataType, booleans: bool = True) -> str:
    """Return 'numeric', 'categorical' or 'unused'. Integer category codes count as numeric."""
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, StringType) or (
        booleans and isinstance(data_type, BooleanType)
    ):
        return "categorical"
    return "unused"


def infer_roles(
    df: DataFrame, label_col: str, key: Sequence[str] = (), booleans: bool = True
) -> ColumnRoles:
    """Infer feature roles from the schema; ``booleans=False`` excludes boolean columns."""
    require_columns(df, [label_col, *key])
    by_role: dict[str, list[str]] = {"numeric": [], "categorical": [], "unused": []}
    for field in df.drop(label_col, *key).schema:
        by_role[infer_role_from_type(field.dataType, booleans)].append(field.name)
    return ColumnRoles(
        label_col, tuple(by_role["numeric"]), tuple(by_role["categorical"]), tuple(key)
    )


def resolve_declared_roles(
    df: DataFrame,
    label_col: str,
    categorical: Sequence[str],
    numeric: Sequence[str] | None = None,
    key: Sequence[str] = (),
    upper_case: Sequence[str] = (),
) -> ColumnRoles:
    """Validate declared roles against the schema. ``numeric`` defaults to all remaining columns."""
    require_columns(df, [label_col, *key, *categorical, *(numeric or ())])
    if numeric is None:
        numeric = df.drop(label_col, *key, *categorical).columns
    non_numeric = [
        name
        for name in numeric
        if infer_role_from_type(df.schema[name].dataType) != "numeric"
    ]
    if non_numeric:
        raise ValueError(
            f"the features {non_numeric} are neither numeric nor declared categorical"
        )
    return ColumnRoles(
        label_col, tuple(numeric), tuple(categorical), tuple(key), tuple(upper_case)
    )


def describe_roles(
    df: DataFrame, label_col: str | None = None, dropped_cols: Collection[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``position``, ``role`` and ``n_missing`` per column in one scan."""
    struct_exprs = []
    for position, field in enumerate(df.schema):
        role = infer_role_from_type(field.dataType)
        if field.name == label_col or field.name in dropped_cols:
            role = "label" if field.name == label_col else "dropped"
        struct_exprs.append(
            f"""named_struct('column_name', {literal(field.name)}, 'position', {position},
                'role', '{role}', 'n_missing', count(*) - count({without_nan(field)}))"""
        )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def features_and_label(
    df: DataFrame, target_col: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Drop identifier columns and move the target column to the end as ``label``."""
    feature_cols = cleaning.drop_columns(df, target_col, *drop).columns
    return cleaning.nan_to_null(df).selectExpr(
        *quote_identifiers(feature_cols), f"{quote(target_col)} AS label"
    )


def select_model_columns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the key, numeric features and ``label`` as doubles, and categoricals as strings."""
    df = cast_label(
        cleaning.upper_case(roles.select(df), *roles.upper_case), roles.label
    )
    return df.selectExpr(
        *quote_identifiers(roles.key),
        *(f"{as_number(name)} AS {quote(name)}" for name in roles.numeric),
        *(
            f"{as_category(df.schema[name])} AS {quote(name)}"
            for name in roles.categorical
        ),
        "label",
    )
