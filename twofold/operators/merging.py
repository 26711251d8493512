"""Deduplicate a change feed to its latest records and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from twofold.functions.sql import quote_identifiers
from twofold.operators.joins import can_broadcast
from twofold.runtime.storage import checkpoint


def get_latest_records(
    table: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` expressions for each key; nulls sort lowest.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = ", ".join(
        quote_identifiers(name for name in table.columns if name not in keys)
    )
    return (
        table.groupBy(*quote_identifiers(keys))
        .agg(
            expr(f"max_by(struct({value_cols}), struct({', '.join(order)})) AS _latest")
        )
        .select(*quote_identifiers(keys), "_latest.*")
    )


def upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching rows in full and insert new ones. Both sides must have unique keys.

    ``origin`` records each row's status relative to the original table: 'kept', 'updated' or
    'inserted'. The merge is idempotent.

    If the changed keys are small enough to broadcast, only the matching rows are shuffled,
    regardless of table size. Otherwise the whole table is shuffled.
    """
    if "origin" not in table.columns:
        table = table.selectExpr("*", "'kept' AS origin")
    changes = checkpoint(changes)
    changed_keys = changes.select(*quote_identifiers(keys))
    if not can_broadcast(changed_keys):
        return _merge_by_key(table, changes, keys)
    matched, unmatched = (
        table.join(broadcast(changed_keys), list(keys), how) for how in ("semi", "anti")
    )
    return _merge_by_key(matched, changes, keys).unionByName(unmatched)


def _merge_by_key(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(
        quote_identifiers(
            name for name in table.columns if name not in (*keys, "origin")
        )
    )
    target_df = table.selectExpr(
        *quote_identifiers(keys), f"struct({value_cols}) AS _old", "origin"
    )
    source_df = changes.selectExpr(
        *quote_identifiers(keys), f"struct({value_cols}) AS _new"
    )
    origin = """CASE WHEN _new IS NULL THEN origin
        WHEN origin IN ('kept', 'updated') THEN 'updated' ELSE 'inserted' END"""
    return (
        target_df.join(source_df, list(keys), "full")
        .selectExpr(
            *quote_identifiers(keys),
            "coalesce(_new, _old) AS _row",
            f"{origin} AS origin",
        )
        .select(*quote_identifiers(keys), "_row.*", "origin")
    )
