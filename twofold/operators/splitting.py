"""Deterministic train/test splits and cross-validation folds.

Each row gets a seeded hash, ``_draw``. The holdout and each fold cover a hash range within each
class, and the range boundaries are computed with a few aggregate scans. Rows are then assigned by
comparison with the boundaries, which needs no sort and is independent of row order and
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold.functions.sql import quote, quote_identifiers, row_hash
from twofold.operators.cleaning import require_columns
from twofold.operators.ordering import BUCKET_SUMMARY, buckets_by_group, values_at_ranks
from twofold.runtime.storage import checkpoint

# Defaults for all jobs: the random seed, the test fraction and the number of folds.
SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5

HOLDOUT = -1
DRAW, FOLD = "_draw", "_fold"

COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class Holdout:
    """Job-level holdout configuration: the test fraction and the random seed for the split."""

    share: float = TEST_FRACTION
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"a holdout share of {self.share} leaves one side without rows"
            )


def split_exact(
    table: DataFrame,
    stratify_by: str | None = None,
    key: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag exactly ``ceil(test_share * n)`` rows as ``is_test``, optionally stratified by class."""
    assigned_df = assign_folds(
        table, stratify_by, key, test_share, n_folds=1, seed=seed
    )
    return assigned_df.withColumn("is_test", expr(f"{FOLD} = {HOLDOUT}")).drop(
        DRAW, FOLD
    )


def split_weighted(
    table: DataFrame,
    key: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag each row as ``is_test`` independently, with probability ``test_share``."""
    assigned_df = assign_random_holdout(table, key, test_share, seed)
    return assigned_df.withColumn("is_test", expr(f"{FOLD} = {HOLDOUT}")).drop(
        DRAW, FOLD
    )


def stratified_kfold(
    table: DataFrame,
    label: str,
    key: Sequence[str] = (),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a ``fold``; sizes differ by at most one, overall and within each class."""
    assigned_df = assign_folds(
        table, label, key, test_share=0, n_folds=n_folds, seed=seed
    )
    return assigned_df.withColumn("fold", expr(FOLD)).drop(DRAW, FOLD)


def assign_folds(
    table: DataFrame,
    stratify_by: str | None,
    key: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``_draw`` and ``_fold``: -1 for an exact-size holdout, else a zero-based fold index.

    Folds are evenly sized. ``stratify_by`` names a 0/1 label column whose class proportions are
    preserved in every split.
    """
    if n_folds < 1:
        raise ValueError("there must be at least one fold")
    test_fraction = _to_exact_fraction(test_share)
    require_columns(table, [stratify_by] if stratify_by else [])
    hashed_df = with_random_draw(table, key, seed)
    if test_fraction == 0 and n_folds == 1:
        return hashed_df.selectExpr("*", f"0 AS {FOLD}")

    stratum = _stratum_expr(stratify_by)
    hash_values_df = hashed_df.selectExpr(f"{stratum} AS group_id", f"{DRAW} AS value")
    buckets = buckets_by_group(
        hash_values_df.groupBy("group_id", expr("shiftright(value, 54)"))
        .agg(*map(expr, BUCKET_SUMMARY))
        .collect()
    )
    if None in buckets:
        raise ValueError(f"{stratify_by} must be 0 or 1 in every row to stratify by it")
    class_sizes = {
        group: sum(b.n_values for b in buckets[group]) for group in sorted(buckets)
    }
    boundary_ranks = {
        (group, fold): end - 1
        for group, split_sizes in compute_split_sizes(
            class_sizes, test_fraction, n_folds
        ).items()
        for (fold, size), end in zip(
            split_sizes.items(), accumulate(split_sizes.values())
        )
        if size
    }
    upper_bounds = values_at_ranks(
        lambda _: hash_values_df,
        buckets,
        [(group, rank) for (group, _), rank in boundary_ranks.items()],
    )
    when_clauses = [
        f"WHEN {stratum} = {group} AND {DRAW} <= {upper_bounds[group, rank]}L THEN {fold}"
        for (group, fold), rank in boundary_ranks.items()
    ]
    fold_expr = f"CASE {' '.join(when_clauses)} ELSE 0 END" if when_clauses else "0"
    return hashed_df.selectExpr("*", f"{fold_expr} AS {FOLD}")


def assign_random_holdout(
    table: DataFrame,
    key: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``_draw`` and ``_fold``: -1 with probability ``test_share``, else 0."""
    threshold = math.floor(_to_exact_fraction(test_share) * 2**64) - 2**63
    fold_expr = f"IF({DRAW} < {threshold}L, {HOLDOUT}, 0)"
    return with_random_draw(table, key, seed).selectExpr("*", f"{fold_expr} AS {FOLD}")


def with_random_draw(
    table: DataFrame, key: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``_draw``, a pseudorandom 64-bit hash of the seed and the row's key.

    Without a key, the hash covers all columns plus the row's index among its duplicates. Duplicates
    are counted and re-expanded in chunks, so a heavily duplicated row does not skew a single task.
    """
    require_columns(table, key)
    if key:
        return table.selectExpr("*", f"{row_hash(seed, key)} AS {DRAW}")

    columns = quote_identifiers(table.columns)
    counts_df = table.groupBy(*columns).agg(expr("count(*) AS _copies"))
    non_skewed_df = counts_df.filter(f"_copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "1L AS _first"
    )
    skewed_df = (
        counts_df.filter(f"_copies > {COPIES_PER_TASK}")
        .selectExpr(
            "*", f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L)) AS _first"
        )
        .repartition(
            table.sparkSession.sparkContext.defaultParallelism, "_first", *columns
        )
    )
    copy_index_expr = f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _copies))) AS _copy"
    return checkpoint(
        non_skewed_df.unionByName(skewed_df)
        .selectExpr(*columns, copy_index_expr)
        .selectExpr(*columns, f"{row_hash(seed, [*table.columns, '_copy'])} AS {DRAW}")
    )


def compute_split_sizes(
    class_sizes: Mapping[int, int], test_share: Fraction, n_folds: int
) -> dict[int, dict[int, int]]:
    """Return the row counts of the holdout and of each fold, per class.

    Holdout rows are allocated proportionally using the largest remainder method. The other rows
    are assigned to folds round-robin, with each class continuing where the previous one stopped.
    """
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(test_share * n_rows)
    quotas = {
        group: divmod(size * n_test, n_rows) for group, size in class_sizes.items()
    }
    n_unallocated = n_test - sum(quotient for quotient, _ in quotas.values())
    rounded_up_groups = sorted(quotas, key=lambda group: (-quotas[group][1], group))[
        :n_unallocated
    ]

    split_sizes, offset = {}, 0
    for group in sorted(class_sizes):
        n_holdout = quotas[group][0] + (group in rounded_up_groups)
        base_size, remainder = divmod(class_sizes[group] - n_holdout, n_folds)
        fold_sizes = {
            fold: base_size + ((fold - offset) % n_folds < remainder)
            for fold in range(n_folds)
        }
        split_sizes[group] = {HOLDOUT: n_holdout, **fold_sizes}
        offset += remainder
    return split_sizes


def _stratum_expr(label: str | None) -> str:
    return f"CASE {quote(label)} WHEN 0 THEN 0 WHEN 1 THEN 1 END" if label else "0"


def _to_exact_fraction(test_share: float) -> Fraction:
    """Convert to an exact fraction, as float error would put 0.2 of 15 rows above 3."""
    if not 0 <= test_share < 1:
        raise ValueError(
            f"the test share must be at least 0 and below 1, not {test_share}"
        )
    return Fraction(test_share).limit_denominator(10**9)
