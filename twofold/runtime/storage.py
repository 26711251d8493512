"""Shared storage, reliable checkpoints and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IO_CHUNK_BYTES = 2**22
_job_checkpoints: ContextVar[list[DataFrame]] = ContextVar("job_checkpoints")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    ``spark.checkpoint.dir`` is required unless Spark is running in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not folder and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="twofold-"))
    return folder or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _job_checkpoints.get([]).append(checkpointed_df)
    return checkpointed_df


def release(checkpointed_df: DataFrame) -> None:
    """Delete the files of a ``checkpoint`` result. Call only when nothing depends on them."""
    java_rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    _delete(checkpointed_df.sparkSession, java_rdd.getCheckpointFile().get())


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in this block on exit. Publish any results before exiting."""
    checkpoints: list[DataFrame] = []
    token = _job_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _job_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            release(checkpointed_df)


class ScratchSpace:
    """Context manager that stores intermediate tables in a shared folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_path(spark, "scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        _delete(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet so that it survives executor loss.

        Its shuffle files are removed immediately instead of waiting for garbage collection.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete any checkpoint files of ``rdd``. Call only when nothing depends on them."""
    if rdd.isCheckpointed():
        _delete(spark, rdd.getCheckpointFile())


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. Fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), _IO_CHUNK_BYTES):
            stream.write(content[offset : offset + _IO_CHUNK_BYTES])
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_IO_CHUNK_BYTES)), b""))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if ``target`` already exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot rename {source} to {target}")


def _delete(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
