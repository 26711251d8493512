"""Skew-resistant joins that keep tasks balanced when a join key is hot."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.functions.sql import quote, quote_identifiers, row_hash
from twofold.runtime.storage import checkpoint
from twofold.runtime.tasks import ship_package

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 10_000
ROWS_PER_JOIN_GROUP = 1_000_000

ROW, _SALT = "_row", "_salt"


def with_row_ids(table: DataFrame) -> DataFrame:
    """Add a unique ``_row`` ID to join results back on, checkpointed to keep the IDs stable."""
    return checkpoint(table.withColumn(ROW, monotonically_increasing_id()))


def join_lookup(table: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``table`` with ``lookup_df``, which must have scalar columns and unique keys.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled, with the hot keys of ``table`` salted across several tasks.
    """
    if can_broadcast(lookup_df):
        return table.join(broadcast(lookup_df), list(on), "left")
    table, lookup_df = salt_hot_keys(table, lookup_df, on, ROWS_PER_JOIN_GROUP)
    return table.join(lookup_df, [*on, _SALT], "left").drop(_SALT)


@dataclass(frozen=True)
class CogroupJoin:
    """Cogroups a probe side and a build side by join key and applies a function to each group.

    Each group has all build rows for its key, whose number the caller must bound, and up to roughly
    ``group_rows`` probe rows. The ``weight`` expression sets how many rows a probe row counts as.
    """

    on: Sequence[str]
    group_rows: int
    partitions: int
    weight: str = "1"

    def dealt(self, build_df: DataFrame) -> DataFrame:
        """Repartition the build side by join key, with no shuffle if its partitioning matches."""
        return build_df.repartition(self.partitions, *self.on)

    @contextmanager
    def seated(self, build_df: DataFrame) -> Iterator[DataFrame]:
        """Partition, sort and persist the build side once for all cogroups computed in the block.

        Partitions are cached on executor disks and recomputed if an executor is lost.
        """
        partitioned = self.dealt(build_df).sortWithinPartitions(*self.on)
        try:
            yield partitioned.persist(StorageLevel.DISK_ONLY)
        finally:
            partitioned.unpersist()

    def hold(
        self,
        probe_df: DataFrame,
        build_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each group's probe and build rows. Either input may be empty."""
        ship_package(probe_df.sparkSession)
        pa_schema = to_arrow_schema(StructType.fromDDL(schema))

        def cogroup_by(keys: Sequence[str], *sides: DataFrame) -> DataFrame:
            left, right = (
                df.repartition(self.partitions, *keys).groupBy(*keys) for df in sides
            )
            return left.cogroup(right).applyInArrow(
                lambda a, b: func(a, b).cast(pa_schema), schema
            )

        probe_df, replicas = salt_hot_keys(
            probe_df, build_df, self.on, self.group_rows, self.weight
        )
        if not build_df.is_cached:
            return cogroup_by([*self.on, _SALT], probe_df, replicas)

        # Avoid reshuffling the cached build side: only a hot key's nonzero salts need replicas.
        replicas = replicas.where(f"{_SALT} > 0")
        if replicas.isEmpty():
            return cogroup_by(self.on, probe_df, build_df)
        # Checkpoint so that both branches of the union see the same salts.
        probe_df = checkpoint(probe_df)
        base_df = cogroup_by(self.on, probe_df.where(f"{_SALT} = 0"), build_df)
        return base_df.union(
            cogroup_by([*self.on, _SALT], probe_df.where(f"{_SALT} > 0"), replicas)
        )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    group_rows: int,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``left`` and replicate the matching ``right`` rows for every salt.

    Keys are counted by hash, so the hot key list stays small regardless of key length. If the list
    is still too long to broadcast, it is truncated and unlisted keys get as many salts as the last
    listed key.
    """
    key_hash = f"{row_hash(0, on)} AS _key_hash"
    hot_keys = (
        left.groupBy(expr(key_hash))
        .agg(expr(f"CAST(ceil(sum({weight}) / {group_rows}) AS INT) AS _groups"))
        .where("_groups > 1")
        .orderBy(desc("_groups"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return left.selectExpr("*", f"0 AS {_SALT}"), right.selectExpr(
            "*", f"0 AS {_SALT}"
        )

    default_n_salts = (
        hot_keys["_groups"][-1].as_py() if hot_keys.num_rows == MAX_HOT_KEYS else 1
    )
    n_salts = f"coalesce(_groups, {default_n_salts})"
    hot_keys_df = broadcast(left.sparkSession.createDataFrame(hot_keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.selectExpr("*", key_hash).join(hot_keys_df, "_key_hash", "left")
        return joined.selectExpr(
            *quote_identifiers(df.columns), f"{salt_expr} AS {_SALT}"
        )

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable on task retry.
    salt_hash = (
        f"hash(spark_partition_id(), {', '.join(quote_identifiers(left.columns))})"
    )
    return (
        add_salt(left, f"pmod({salt_hash}, {n_salts})"),
        add_salt(right, f"explode(sequence(0, {n_salts} - 1))"),
    )


def can_broadcast(table: DataFrame) -> bool:
    """Scan a table of scalar columns to check whether it is small enough to broadcast."""
    varlen_cols = [
        quote(name) for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    sizes = [
        f"{8 * (len(table.columns) + 2)}L",
        *(f"nvl(octet_length({c}), 0)" for c in varlen_cols),
    ]
    (n_bytes,) = table.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()
    return n_bytes <= MAX_BROADCAST_BYTES
