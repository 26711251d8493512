"""Ranks, running totals and order statistics for groups of any size.

A standard window function sorts each group in a single task. That does not scale here, because the
groups (classes, models or columns) are few and each holds a large share of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct

from twofold.functions.sql import typed_array, literal
from twofold.runtime.storage import checkpoint

BAND = "_band"
BUCKET_SUMMARY = ("min(value) AS low", "max(value) AS high", "count(value) AS n_values")
BUCKETS_PER_PASS = 4096


def assign_range_bands(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the table into similarly sized bands, numbered in sort order in ``_band``."""
    return table.repartitionByRange(*by, *order).withColumn(BAND, spark_partition_id())


def running_totals(
    table: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as ``all_<name>``.

    ``order`` must be unique within a group. Running sums are computed within each band, then offset
    by the totals of preceding bands. Computing the offsets takes only one row per band and group.
    """
    banded = assign_range_bands(table, by, order).withColumn("_part", struct(BAND, *by))
    running = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same bands.
    banded = checkpoint(
        banded.selectExpr("*", *(f"{e} AS {n}" for n, e in measures.items()))
    )

    group_window = Window.partitionBy(*(f"_part.{name}" for name in by))
    preceding = group_window.orderBy(f"_part.{BAND}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        banded.groupBy("_part")
        .agg(*(expr(f"sum({name}) AS {name}") for name in measures))
        .withColumns(
            {f"_before_{name}": F.sum(name).over(preceding) for name in measures}
        )
        .withColumns(
            {f"all_{name}": F.sum(name).over(group_window) for name in measures}
        )
        .drop(*measures)
    )
    return (
        banded.withColumns({name: F.sum(name).over(running) for name in measures})
        .join(offsets, "_part")
        .withColumns(
            {name: expr(f"{name} + coalesce(_before_{name}, 0)") for name in measures}
        )
        .drop("_part", BAND, *(f"_before_{name}" for name in measures))
    )


def with_position(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group."""
    return running_totals(table, by, order, {"position": "1L"}).drop("all_position")


class Bucket(NamedTuple):
    """A histogram bucket. Buckets in the same group do not overlap."""

    low: float
    high: float
    n_values: int


def buckets_by_group(rows: Iterable[Row]) -> dict[int, list[Bucket]]:
    """Convert bucket summary rows into a sorted list of non-empty buckets per ``group_id``."""
    buckets = defaultdict(list)
    for row in rows:
        if row.n_values:
            buckets[row.group_id].append(Bucket(row.low, row.high, row.n_values))
    return {group: sorted(group_buckets) for group, group_buckets in buckets.items()}


def values_at_ranks(
    select_values: Callable[[set[int]], DataFrame],
    buckets: Mapping[int, list[Bucket]],
    ranks: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Find the exact value at each ``(group, rank)`` without sorting the data. Ranks start at 0.

    ``buckets`` is a coarse histogram per group, and ``select_values`` returns the ``group_id`` and
    ``value`` rows for the given groups. Each scan subdivides the buckets containing a target rank
    until its value is determined. Only bucket summaries are shuffled or collected.
    """
    resolved = {}
    pending = {
        (group, rank): _locate_rank(buckets[group], rank) for group, rank in ranks
    }
    while True:
        for target, (bucket, rank) in list(pending.items()):
            if bucket.low == bucket.high or rank in (0, bucket.n_values - 1):
                resolved[target] = bucket.high if rank else bucket.low
                del pending[target]
        if not pending:
            return resolved
        parents = sorted(
            {(group, bucket) for (group, _), (bucket, _) in pending.items()}
        )
        refined = _refine_buckets(
            select_values({group for group, _ in parents}), parents
        )
        pending = {
            target: _locate_rank(refined[target[0], bucket], rank)
            for target, (bucket, rank) in pending.items()
        }


def _locate_rank(buckets: list[Bucket], rank: int) -> tuple[Bucket, int]:
    for bucket in buckets:
        if rank < bucket.n_values:
            return bucket, rank
        rank -= bucket.n_values
    raise ValueError("the table changed between two scans")


def _refine_buckets(
    values: DataFrame, parents: list[tuple[int, Bucket]]
) -> dict[tuple[int, Bucket], list[Bucket]]:
    min_group = parents[0][0]
    max_group = parents[-1][0]
    value_type = dict(values.dtypes)["value"]
    bounds: list[list[str]] = [[] for _ in range(min_group, max_group + 1)]
    for index, (group, bucket) in enumerate(parents):
        bounds[group - min_group].append(
            f"struct({index}, {', '.join(map(literal, bucket))})"
        )
    bounds_type = (
        f"STRUCT<parent: INT, start: {value_type}, stop: {value_type}, size: BIGINT>"
    )
    bounds_arrays = ", ".join(
        typed_array(group_bounds, bounds_type) for group_bounds in bounds
    )
    sub_bucket = f"floor((value - start) / (stop - start) * {BUCKETS_PER_PASS})"
    refined = buckets_by_group(
        values.selectExpr(
            "value", f"inline(get(array({bounds_arrays}), group_id - ({min_group})))"
        )
        .filter("value BETWEEN start AND stop")
        .groupBy(
            expr("parent AS group_id"),
            expr(f"IF(size <= {BUCKETS_PER_PASS}, value, {sub_bucket}) AS part"),
        )
        .agg(*map(expr, BUCKET_SUMMARY))
        .collect()
    )
    return {parent: refined.get(index, []) for index, parent in enumerate(parents)}
