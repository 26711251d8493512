"""Streaming sources that read incoming files or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from twofold.sources.tables import list_complete_versions, current_version, next_version

MAX_FILES_PER_BATCH = 1000
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` and binary ``content`` of each file that arrives in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(folder)


def replay_table_as_stream(
    spark: SparkSession, path: str, folder: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream, targeting ``n_batches`` micro-batches, as in a backfill.

    Micro-batches read whole files, so a table with too few is rewritten as smaller files in
    ``folder/feed``. The copy is written only once, so that a restarted job finds the files
    recorded in its checkpoint.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < n_batches:
        replay_folder = f"{folder}/feed"
        if not list_complete_versions(spark, replay_folder):
            rows_per_file = math.ceil(df.count() / n_batches)
            with next_version(spark, replay_folder) as copy_path:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(copy_path)
        path = current_version(spark, replay_folder)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / n_batches), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
