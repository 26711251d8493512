"""Cached blocks of training rows and distributed passes over them for iterative models.

Training runs hundreds of short jobs over the same rows. They are the only data kept in an RDD,
because repeating query planning and row conversion would cost more than the job itself.

Results are reduced in shard order, so a model is independent of input partitioning and cluster
size. Pooling is only safe for integers, whose sums do not depend on the order of addition.
"""

from __future__ import annotations

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import SparkSession

from twofold.models.shards import Sharding
from twofold.runtime.storage import delete_checkpoint, get_shared_folder
from twofold.runtime.tasks import settle_worker

UPDATES_PER_CHECKPOINT = 8
MAX_CLOSURE_BYTES = 2**17
MAX_POOL_BLOCKS = 32

Kernel = Callable[[Any, Any], Any]
Solver = Generator[Any, Any, Any]
CompressedPickle = tuple[bytes, int]
Payload = dict[int, CompressedPickle] | Broadcast
SolverKey = tuple[int, Hashable]

# A task whose input is smaller than one TCP segment waits 40 ms for a delayed ACK. This dummy
# entry belongs to no fit, fills a segment, and compresses to almost nothing in the cache.
_PADDING = [((None, None), bytes(2**16))]


def add(left: Any, right: Any) -> Any:
    """Add two identically nested collections of numbers and arrays element-wise."""
    if isinstance(left, dict):
        return {key: add(value, right[key]) for key, value in left.items()}
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


class Blocks:
    """Cached values keyed by ``(fit, shard)``. Lost partitions are recomputed from lineage.

    Entries are cached in lists (``parcels``), so data they share is stored only once.
    Each method runs ``kernel(value, args_by_fit[fit])`` on executors and skips unlisted fits.
    """

    def __init__(
        self, spark: SparkSession, parcels: RDD, sharding: Sharding, n_pools: int = 0
    ):
        self._spark = spark
        self.sharding = sharding
        self._n_pools = n_pools
        self._values = self._cached(parcels)
        self._superseded: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._n_updates = 0

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached RDDs and delete the checkpoints written by updates."""
        self._release_superseded(kept_checkpoints=0)
        self._values.unpersist()

    def map(self, kernel: Kernel, args_by_fit: Mapping[int, Any]) -> Blocks:
        """Return new cached blocks with the kernel applied to each value."""
        return Blocks(
            self._spark,
            self._apply(_update_partition, kernel, _serialize_arguments(args_by_fit)),
            self.sharding,
        )

    def pooled(
        self,
        kernel: Kernel,
        merge: Kernel,
        args_by_fit: Mapping[int, Any],
        n_merged: int,
    ) -> Blocks:
        """Like ``map``, but repartition for short passes dominated by task startup overhead.

        The kernel splits a value and yields ``(target shard, part)`` pairs. Shards are shuffled
        into one partition (*pool*) per core, or more if those would be too large. Within a pool,
        ``merge(parts, args_by_fit[fit])`` merges up to ``n_merged`` shards of a fit into one value.
        A pass runs one task per pool and reduces locally, so the reduction must be
        order-independent.
        """
        fits = sorted(args_by_fit)
        n_shards = self.sharding.n_shards
        payload = _serialize_arguments(args_by_fit)
        n_blocks = len(fits) * n_shards
        n_cores = self._values.context.defaultParallelism
        n_pools = min(
            n_blocks, n_cores * math.ceil(n_blocks / (n_cores * MAX_POOL_BLOCKS))
        )

        def get_pool_id(key: tuple[int, int]) -> int:
            return (fits.index(key[0]) * n_shards + key[1]) * n_pools // n_blocks

        partitioned = self._apply(_split_into_shards, kernel, payload).partitionBy(
            n_pools, get_pool_id
        )
        parcels = partitioned.mapPartitions(
            functools.partial(_merge_pool, merge, payload, n_merged)
        )
        return Blocks(self._spark, parcels, self.sharding, n_pools)

    def update(self, kernel: Kernel, args_by_fit: Mapping[int, Any]) -> None:
        """Replace the values, periodically truncating the lineage with a reliable checkpoint."""
        self._superseded.append(self._values)
        self._values = self._cached(
            self._apply(_update_partition, kernel, _serialize_arguments(args_by_fit))
        )
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            get_shared_folder(self._spark)
            self._values.checkpoint()
            self._checkpoints.append(self._values)

    @contextmanager
    def results(self, kernel: Kernel, args_by_fit: Mapping[int, Any]) -> Iterator[RDD]:
        """Yield an RDD of results keyed by ``(fit, shard)``. Consume it in the ``with`` block."""
        payload = _serialize_arguments(args_by_fit)
        if (
            sum(len(compressed) for compressed, _ in payload.values())
            <= MAX_CLOSURE_BYTES
        ):
            yield self._apply(_apply_kernel, kernel, payload)
        else:
            broadcast = self._values.context.broadcast(payload)
            try:
                yield self._apply(_apply_kernel, kernel, broadcast)
            finally:
                broadcast.destroy()
        self._release_superseded(kept_checkpoints=1)

    def total(
        self, kernel: Kernel, args_by_fit: Mapping[int, Any], combine: Kernel = add
    ) -> dict[int, Any]:
        """Run one pass and tree-reduce each fit's results to limit the fan-in at any node."""
        n_parts = self.sharding.n_shards
        fan_in = self.sharding.fan_in
        reduce_adjacent = functools.partial(_combine_adjacent, combine, fan_in)
        with self.results(kernel, args_by_fit) as parts:
            is_colocated = self.sharding.shards_per_task == fan_in
            if self._n_pools:
                parts = parts.mapPartitionsWithIndex(
                    functools.partial(_combine_pool, combine)
                )
                n_parts, is_colocated = self._n_pools, False
            while n_parts > fan_in:
                n_parts = math.ceil(n_parts / fan_in)
                if not is_colocated:
                    parts = parts.partitionBy(n_parts, lambda key: key[1] // fan_in)
                parts, is_colocated = parts.mapPartitions(reduce_adjacent), False
            collected = parts.map(_serialize).collect()
        return {
            fit: value
            for (fit, _), value in reduce_adjacent(map(_deserialize, collected))
        }

    def solve(
        self, kernel: Kernel, solvers: Mapping[SolverKey, Solver]
    ) -> dict[SolverKey, Any]:
        """Run solvers, keyed by ``(fit, name)``, in shared passes and return their results.

        A solver is a generator that yields a request and is sent the aggregated result. The kernel
        receives the requests for a block's fit, keyed by name, and returns its partial results.
        """
        iterations = self.solve_in_turns(kernel, solvers)
        return {
            key: result for completed in iterations for key, result in completed.items()
        }

    def solve_in_turns(
        self, kernel: Kernel, solvers: Mapping[SolverKey, Solver]
    ) -> Iterator[dict[SolverKey, Any]]:
        """Like ``solve``, but yield the results of newly completed solvers after each pass."""
        totals = dict.fromkeys(solvers)
        while totals:
            requests, completed = {}, {}
            for (fit, name), total in totals.items():
                try:
                    request = solvers[fit, name].send(total)
                except StopIteration as stop:
                    completed[fit, name] = stop.value
                else:
                    requests.setdefault(fit, {})[name] = request
            yield completed
            by_fit = self.total(kernel, requests) if requests else {}
            totals = {
                (fit, name): by_fit[fit][name] for fit in by_fit for name in by_fit[fit]
            }

    def _apply(self, task: Callable, kernel: Kernel, payload: Payload) -> RDD:
        return self._values.mapPartitionsWithIndex(
            functools.partial(task, kernel, payload)
        )

    def _cached(self, rdd: RDD) -> RDD:
        padded = rdd.mapPartitions(lambda items: itertools.chain(items, [_PADDING]))
        # Pools are read thousands of times, so they are cached uncompressed.
        uncompressed = StorageLevel.MEMORY_AND_DISK_DESER
        compressed = StorageLevel.MEMORY_AND_DISK
        return padded.persist(uncompressed if self._n_pools else compressed)

    def _release_superseded(self, kept_checkpoints: int) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
        while len(self._checkpoints) > kept_checkpoints:
            delete_checkpoint(self._spark, self._checkpoints.pop(0))


def _serialize_arguments(args_by_fit: Mapping[int, Any]) -> dict[int, CompressedPickle]:
    """Snapshot arguments against later mutation, per fit so tasks deserialize only their own."""
    return {fit: _serialize(value) for fit, value in args_by_fit.items()}


def _apply_kernel(
    kernel: Kernel, payload: Payload, _: int, parcels: Iterable
) -> Iterator:
    settle_worker()
    args_by_fit = payload.value if isinstance(payload, Broadcast) else payload
    for (fit, shard), value in itertools.chain.from_iterable(parcels):
        if fit in args_by_fit:
            yield (fit, shard), kernel(value, _deserialize(args_by_fit[fit]))


def _update_partition(
    kernel: Kernel, payload: Payload, task: int, parcels: Iterable
) -> Iterator:
    return filter(
        None,
        (list(_apply_kernel(kernel, payload, task, [parcel])) for parcel in parcels),
    )


def _split_into_shards(
    kernel: Kernel, payload: Payload, task: int, parcels: Iterable
) -> Iterator:
    for (fit, _), parts in _apply_kernel(kernel, payload, task, parcels):
        yield from (((fit, shard), part) for shard, part in parts)


def _merge_pool(
    merge: Kernel, payload: Payload, n_merged: int, entries: Iterable
) -> Iterator:
    parts_by_key: dict[tuple[int, int], list] = {}
    for key, part in entries:
        parts_by_key.setdefault(key, []).append(part)
    for fit, fit_keys in itertools.groupby(sorted(parts_by_key), lambda key: key[0]):
        for keys in itertools.batched(fit_keys, n_merged):
            parts = [part for key in keys for part in parts_by_key.pop(key)]
            yield [(keys[0], merge(parts, _deserialize(payload[fit])))]


def _combine_pool(combine: Kernel, pool: int, parts: Iterable) -> Iterator:
    for fit, group in itertools.groupby(parts, lambda part: part[0][0]):
        yield (fit, pool), functools.reduce(combine, (value for _, value in group))


def _serialize(part: Any) -> CompressedPickle:
    pickled = pickle.dumps(part, pickle.HIGHEST_PROTOCOL)
    return pa.compress(pickled, "zstd", asbytes=True), len(pickled)


def _deserialize(packed: CompressedPickle) -> Any:
    return pickle.loads(pa.decompress(*packed, "zstd"))


def _combine_adjacent(combine: Kernel, fan_in: int, parts: Iterable) -> Iterator:
    """Reduce values keyed by ``(fit, index)`` in order, in groups of ``fan_in`` indices."""
    sorted_parts = sorted(parts, key=lambda part: part[0])
    for key, group in itertools.groupby(
        sorted_parts, lambda part: (part[0][0], part[0][1] // fan_in)
    ):
        yield key, functools.reduce(combine, (value for _, value in group))
