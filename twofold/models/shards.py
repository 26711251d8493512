"""Partition encoded rows into shards of bounded size and pack them into NumPy blocks."""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold.models.matrix import (
    MAX_ABS_VALUE,
    Matrix,
    list_array_to_matrix,
    group_indices_by_key,
)
from twofold.operators.encoding import CODES, Encoding, FeatureLayout
from twofold.operators.fits import FIT
from twofold.operators.splitting import DRAW
from twofold.runtime.tasks import ship_package

RAW_NUMBERS = "_raw_numbers"

MAX_SHARD_CELLS = 2**22
ROWS_WORTH_A_TASK = 2500
FAN_IN = 16
MIN_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Scaler:
    """One fit's layout, its raw numeric ``columns``, and their fill, center and scale values."""

    layout: FeatureLayout
    columns: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, encoding: Encoding, fit: int) -> Scaler:
        """Build a scaler that lets tasks encode numeric features exactly as ``encoding`` does."""
        scalings = [
            encoding.numbers.scaling(name, fit) for name in encoding.numbers.scalings
        ]
        states = np.array(
            [astuple(scaling) for scaling in scalings if scaling]
        ).reshape(-1, 3)
        return cls(
            encoding.layout(fit), np.flatnonzero(list(map(bool, scalings))), states.T
        )

    def numbers(self, raw: np.ndarray) -> np.ndarray:
        """Impute missing values (NaN), then center, scale and clip the numeric features."""
        values, (fill_values, centers, scales) = (
            raw.take(self.columns, axis=1),
            self.states,
        )
        np.copyto(values, fill_values, where=np.isnan(values))
        values -= centers
        values /= scales
        return values.clip(-MAX_ABS_VALUE, MAX_ABS_VALUE, out=values)


@dataclass(frozen=True)
class Block:
    """The rows of one fit in one shard, sorted by the ``DRAW`` column.

    All fits in a shard share one ``raw`` array of numeric features. Each stores only its row
    indices into that array (``places``) and scales the rows when its matrix is first accessed.
    """

    shard: int
    raw: np.ndarray
    places: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    scaler: Scaler

    @cached_property
    def matrix(self) -> Matrix:
        """The feature matrix under this fit's encoding."""
        numbers = self.scaler.numbers(self.raw.take(self.places, axis=0))
        return Matrix(numbers, self.codes.astype(np.int32), self.scaler.layout)


BlockEntry = tuple[tuple[int, int], Block]


@dataclass(frozen=True)
class Sharding:
    """The shard count, tree-reduce fan-in and assignment of shards to tasks.

    A row's shard depends only on its ``DRAW`` value and the table size. Cluster size only
    determines whether a task holds one shard or ``fan_in`` adjacent shards.
    """

    n_shards: int
    fan_in: int
    shards_per_task: int

    @classmethod
    def of(cls, n_rows: int, n_columns: int, n_cores: int) -> Sharding:
        """Choose enough shards to bound their size, or more if parallelism outweighs task cost."""
        target_shards = math.ceil(math.sqrt(n_rows / ROWS_WORTH_A_TASK))
        n_shards = max(
            2, target_shards, math.ceil(n_rows * n_columns / MAX_SHARD_CELLS)
        )
        should_coalesce = n_shards >= FAN_IN * MIN_TASKS_PER_CORE * n_cores
        return cls(n_shards, FAN_IN, FAN_IN if should_coalesce else 1)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows by shard, keeping each shard contiguous within its partition."""
        n_tasks = math.ceil(self.n_shards / self.shards_per_task)
        partition_id = expr(f"INT({self._shard} DIV {self.shards_per_task})")
        sharded_df = df.repartitionById(n_tasks, partition_id)
        return (
            sharded_df.sortWithinPartitions(expr(self._shard))
            if n_tasks < self.n_shards
            else sharded_df
        )

    def pack(self, sharded_df: DataFrame, scalers: Mapping[int, Scaler]) -> RDD:
        """Pack the output of ``arrange`` (raw numeric features, codes and ``label``) into blocks.

        Each RDD element is a parcel: a list of ``((fit, shard), block)`` sharing their raw arrays.
        """
        spark = sharded_df.sparkSession
        fits = sorted(scalers)
        ship_package(spark)
        # With fewer shards than cores, spread each shard's fits across tasks.
        n_blocks = self.n_shards * len(fits)
        n_tasks = max(
            self.n_shards, min(spark.sparkContext.defaultParallelism, n_blocks)
        )

        def get_partition_id(entry: BlockEntry) -> int:
            fit, shard = entry[0]
            return (shard * len(fits) + fits.index(fit)) * n_tasks // n_blocks

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id, entries in itertools.groupby(
                _build_blocks(batches, scalers), get_partition_id
            ):
                yield pa.record_batch(
                    {"parcel": [pickle.dumps((partition_id, list(entries)))]}
                )

        blocks_rdd = (
            sharded_df.selectExpr(
                f"{self._shard} AS shard", FIT, DRAW, RAW_NUMBERS, CODES, "label"
            )
            .mapInArrow(serialize_blocks, "parcel BINARY")
            .rdd.map(lambda row: pickle.loads(row.parcel))
        )
        return (
            blocks_rdd.partitionBy(n_tasks, int)
            if n_tasks > self.n_shards
            else blocks_rdd
        ).values()

    @property
    def _shard(self) -> str:
        return f"pmod(hash({DRAW}), {self.n_shards})"


def _build_blocks(
    batches: Iterable[pa.RecordBatch], scalers: Mapping[int, Scaler]
) -> Iterator[BlockEntry]:
    shard_chunks = (
        (shard, batch.slice(rows[0], len(rows)))
        for batch in batches
        for shard, rows in group_indices_by_key(np.asarray(batch["shard"]))
    )
    for shard, group in itertools.groupby(shard_chunks, key=lambda item: item[0]):
        table = pa.Table.from_batches([chunk for _, chunk in group]).sort_by(DRAW)
        labels = np.asarray(table["label"], np.int8)
        raw, raw_indices = _deduplicate_consecutive_rows(_cells(table[RAW_NUMBERS]))
        codes = _cells(table[CODES])
        codes = codes.astype(np.min_scalar_type(-1 - codes.max(initial=0)))
        for fit, fit_rows in group_indices_by_key(np.asarray(table[FIT])):
            block = Block(
                shard,
                raw,
                raw_indices[fit_rows],
                codes[fit_rows],
                labels[fit_rows],
                scalers[fit],
            )
            yield (fit, shard), block


def _cells(lists: pa.ChunkedArray) -> np.ndarray:
    return list_array_to_matrix(lists, len(lists[0]))


def _deduplicate_consecutive_rows(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows without consecutive duplicates, and each input row's index into them."""
    bits = raw.view(np.int64)
    is_run_start = np.append(True, (bits[1:] != bits[:-1]).any(axis=1))
    inverse = is_run_start.cumsum() - 1
    return raw[is_run_start], inverse.astype(np.min_scalar_type(inverse[-1]))
