"""Write and upsert the training data shared across experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twofold.functions.sql import quote, quote_identifiers
from twofold.operators.labels import filter_unlabelled
from twofold.operators.merging import upsert
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import FOLD, SEED
from twofold.plans.validation import assign_stratified_folds
from twofold.runtime.storage import releasing_checkpoints
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import (
    list_complete_versions,
    publish,
    read_published,
    replace_table,
)


def write_folds(
    df: DataFrame, roles: ColumnRoles, folder: str, seed: int = SEED
) -> DataFrame:
    """Write labelled rows to ``folder/folds``, partitioned by fold (-1 for the holdout).

    Unlabelled rows go to ``folder/unlabelled``. Both are plain Parquet tables that any reader can
    open, and a rerun overwrites them. Returns the written folds table.
    """
    folds_df = assign_stratified_folds(df, roles, seed=seed).selectExpr(
        *quote_identifiers([*roles.key, *roles.features]),
        f"INT({quote(roles.label)}) AS label",
        f"{FOLD} AS fold",
    )
    written_df, _ = run_concurrently(
        df.sparkSession,
        lambda: replace_table(folds_df, f"{folder}/folds", partition_by=["fold"]),
        lambda: replace_table(
            filter_unlabelled(df, roles.label), f"{folder}/unlabelled"
        ),
    )
    return written_df


@releasing_checkpoints()
def merge_into(
    folder: str, changes: DataFrame, key: Sequence[str], initial: DataFrame
) -> DataFrame:
    """Upsert ``changes`` into a published table, created from ``initial`` if absent; return it."""
    spark = changes.sparkSession
    if list_complete_versions(spark, folder):
        target_df = read_published(spark, folder)
    else:
        target_df = publish(initial, folder)
    return publish(upsert(target_df, changes, key), folder)
