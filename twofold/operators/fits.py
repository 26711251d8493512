"""Helpers for training several independent models in shared scans of one table.

A *fit* is identified by its held-out fold: fit 2 trains on the other training folds and is
evaluated on fold 2, while fit -1 trains on all training folds and is evaluated on the holdout.
Every estimator groups by the ``_fit`` column, so there is no leakage between fits and
cross-validation runs as many Spark jobs as a single model. A table without that column is treated
as a single fit. If the column already exists, each fit has its own training and holdout rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twofold.functions.sql import literal
from twofold.operators.splitting import FOLD, HOLDOUT

FIT = "_fit"
FULL_FIT = HOLDOUT


def training_rows_per_fit(table: DataFrame, fits: Sequence[int]) -> DataFrame:
    """Return each training row once for every fit that trains on it."""
    train_df = table.filter(f"{FOLD} != {HOLDOUT}")
    if FIT in table.columns:
        return train_df.filter(col(FIT).isin(*fits))
    if len(fits) == 1:
        return train_df.filter(f"{FOLD} != {fits[0]}").selectExpr(
            "*", f"{fits[0]} AS {FIT}"
        )
    return train_df.selectExpr(
        "*", f"explode(array_remove({literal(fits)}, {FOLD})) AS {FIT}"
    )


def held_out_rows_per_fit(table: DataFrame, fits: Sequence[int]) -> DataFrame:
    """Return each fit's held-out rows, tagged with its fit ID."""
    if FIT in table.columns:
        return table.filter(f"{FOLD} = {HOLDOUT}").filter(col(FIT).isin(*fits))
    held_out_df = table.filter(f"{FOLD} IN ({', '.join(map(literal, fits))})")
    return held_out_df.selectExpr(
        "*", f"{fits[0] if len(fits) == 1 else FOLD} AS {FIT}"
    )


def with_fit_id(table: DataFrame) -> DataFrame:
    """Assign all rows to the full fit, unless the table already has a ``_fit`` column."""
    return (
        table if FIT in table.columns else table.selectExpr("*", f"{FULL_FIT} AS {FIT}")
    )


def per_fit_expr(values: Mapping[int, Any]) -> str:
    """Build a SQL expression that looks up the value for a row's fit, or null if there is none.

    With a single fit, the expression folds to a constant.
    """
    lookup = [
        values.get(fit) for fit in range(FULL_FIT, max(values, default=FULL_FIT) + 1)
    ]
    return f"get({literal(lookup)}, {FIT} - ({FULL_FIT}))"
