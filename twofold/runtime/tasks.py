"""Helpers for concurrent job submission, parallelism and Python worker setup."""

from __future__ import annotations

import functools
import gc
import io
import threading
import weakref
import zipfile
from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from twofold.runtime.storage import new_shared_path, write_file

MAX_CONCURRENT_JOBS = 12
MAX_REUSED_BYTES = 31 * 2**20

_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


def consume_concurrently(
    spark: SparkSession, items: Iterable, consume: Callable[[list], Any]
) -> None:
    """Consume items in a background thread as they are produced, batching all pending items.

    If the producer fails, items already queued are consumed before the error is raised.
    """
    pending: deque = deque()

    def drain_queue() -> None:
        if batch := [pending.popleft() for _ in range(len(pending))]:
            consume(batch)

    with ThreadPoolExecutor(1) as pool:
        futures = []
        for item in items:
            pending.append(item)
            futures.append(_submit(pool, spark, drain_queue))
        for future in futures:
            future.result()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized DataFrame by ``key`` if it would leave most cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() < n_cores else df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per Spark application."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        # A package imported from an archive has already been distributed with --py-files.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_shared_path(spark, package_dir.name)}.zip"
        sc.addPyFile(write_file(spark, path, buffer.getvalue()))
        _shipped_contexts.add(sc)


@functools.cache
def settle_worker() -> None:
    """Prepare a Python worker for many short tasks.

    Exclude imported modules from the garbage collection after every task, which takes 50 ms.
    Also allocate and free one large buffer so that glibc reuses memory for smaller allocations
    instead of calling mmap for each one.
    """
    gc.freeze()
    bytes(MAX_REUSED_BYTES)


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Submit an action with the calling thread's Spark local properties and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
