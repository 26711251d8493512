"""Streaming table sinks with exactly-once semantics across restarts.

A table's ``writer`` can be started with any trigger. ``process_available_and_read`` processes the
data that has arrived since the last run and then stops, which suits scheduled jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from twofold.operators.merging import get_latest_records
from twofold.runtime.storage import find, write_file
from twofold.sources.tables import (
    VERSION,
    list_complete_versions,
    current_version,
    next_version,
    publish,
    read_published,
)

CHANGES_PER_SNAPSHOT = 32
_SNAPSHOT = "_SNAPSHOT"


@dataclass(frozen=True)
class AppendOnlyTable:
    """Sink that appends rows to ``folder/rows`` exactly once using Spark's file sink."""

    stream: DataFrame
    folder: str
    partition_by: Sequence[str] = ()

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting the query."""
        return (
            self.stream.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", f"{self.folder}/rows")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        return reader.parquet(f"{self.folder}/rows")


@dataclass(frozen=True)
class UpsertTable:
    """Sink that keeps the latest row per ``key`` by ``order``, breaking ties by latest arrival.

    Each micro-batch writes only its updated keys as a new version of ``folder/rows``. The last
    full snapshot and all later versions are merged on read. Batch writes are idempotent.
    """

    stream: DataFrame
    folder: str
    key: Sequence[str]
    order: Sequence[str] = ()

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting the query."""
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._upsert)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        spark = self.stream.sparkSession
        paths = self._live_versions()
        if not paths:
            return spark.createDataFrame([], self.stream.schema)
        reader = spark.read.schema(self.stream.schema).option("basePath", self._rows)
        return get_latest_records(
            reader.parquet(*paths), self.key, [*self.order, VERSION]
        ).drop(VERSION)

    @property
    def _rows(self) -> str:
        return f"{self.folder}/rows"

    def _upsert(self, batch_df: DataFrame, _: int) -> None:
        spark = self.stream.sparkSession
        publish(
            (
                get_latest_records(batch_df, self.key, self.order)
                if self.order
                else batch_df
            ),
            self._rows,
        )
        if len(self._live_versions()) > CHANGES_PER_SNAPSHOT:
            with next_version(spark, self._rows) as path:
                self.read().write.parquet(path)
                write_file(spark, f"{path}/{_SNAPSHOT}", b"")

    def _live_versions(self) -> list[str]:
        spark, active_paths = self.stream.sparkSession, []
        for path in reversed(list_complete_versions(spark, self._rows).values()):
            active_paths.append(path)
            if find(spark, f"{path}/{_SNAPSHOT}"):
                break
        return active_paths


@dataclass(frozen=True)
class SummaryTable:
    """Sink for summaries that cannot be expressed as streaming aggregations.

    Each micro-batch is pre-aggregated by ``condense`` and stored once. ``summarize`` then combines
    all partial aggregates, and the result is published after every batch.
    """

    stream: DataFrame
    folder: str
    condense: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting the query."""
        writer = self.stream.writeStream.foreachBatch(self._add)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def read(self) -> DataFrame:
        """Read the summary of all micro-batches processed so far."""
        spark = self.stream.sparkSession
        if list_complete_versions(spark, f"{self.folder}/rows"):
            return read_published(spark, f"{self.folder}/rows")
        return self.summarize(
            self.condense(spark.createDataFrame([], self.stream.schema))
        )

    def _add(self, batch_df: DataFrame, number: int) -> None:
        spark = self.stream.sparkSession
        publish(self.condense(batch_df), f"{self.folder}/batches/{number}")
        paths = [
            current_version(spark, batch_folder)
            for batch_folder in find(spark, f"{self.folder}/batches/*")
        ]
        publish(self.summarize(spark.read.parquet(*paths)), f"{self.folder}/rows")


def process_available_and_read(
    table: AppendOnlyTable | UpsertTable | SummaryTable,
) -> DataFrame:
    """Process all available data, resuming from the last checkpoint, and read the table."""
    table.writer().trigger(availableNow=True).start().awaitTermination()
    return table.read()
