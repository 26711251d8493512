"""What the text operators share on the Spark side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    length,
    log2,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.llm.arrays import counts_to_offsets, find_runs
from twofold.runtime.tasks import ship_package

CHUNK_BYTES = 1 << 19
MAX_BROADCAST_IDS = 1_000_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_batches(
    table: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``work`` over each partition's Arrow batches and cast what it yields to ``schema``.

    Both sides hold a batch outside the executor's heap, so batches are made small unless the
    session has chosen their size.
    """
    spark = table.sparkSession
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                _cast_array(columns[field.name], field.type) for field in arrow_fields
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_fields)

    run.__name__ = getattr(work, "func", work).__name__
    return table.mapInArrow(run, fields)


def map_texts(
    table: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run ``work`` over chunks of whole rows, so that its memory follows the longest text only.

    Work that gives one row for each row may name input columns to ``carry`` in front of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, text):
            yield {name: chunk[name] for name in carry} | work(chunk)

    run.__name__ = getattr(work, "func", work).__name__
    fields = [table.schema[name] for name in carry] + StructType.fromDDL(schema).fields
    return map_batches(table, run, StructType(fields))


def chunks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``CHUNK_BYTES`` in the column ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        for first, count in zip(
            *find_runs(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(first, count)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """The rows that can be referred to by ``doc_id``.

    Rows without an id are left out. Of rows that share an id, the one with the greatest text
    stands. Only the ids are shuffled unless one of them does repeat.
    """
    named = docs.where(col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return named
    rows = named.select("doc_id", struct("*").alias("row"))
    greatest = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy("doc_id").agg(greatest.alias("row")).select("row.*")


def filter_by_id(
    table: DataFrame, stored_ids: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """A ``semi`` or ``anti`` join on a whole number. Rows stay in place if the ids are few."""
    ids = stored_ids.select(key)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return (
        table.select(key, struct("*").alias("row")).join(ids, key, how).select("row.*")
    )


def replace_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the struct column ``row`` with a new text, and a new ``n_chars`` if it has one."""
    row = col("row").withField("text", col("new_text"))
    for field in rows.schema["row"].dataType:
        if field.name == "n_chars":
            row = row.withField("n_chars", length("new_text").cast(field.dataType))
    return (
        rows.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def collect_most_frequent(stored_counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``n``, cut by a histogram and not a sort."""
    level = floor(4 * log2(col("n") + 1))
    histogram = stored_counts.groupBy(level.alias("level")).count().collect()
    too_low, total = -1, 0
    for value, count in sorted(histogram, reverse=True):
        total += count
        if total > limit:
            too_low = value
            break
    return stored_counts.where(level > too_low).toArrow()


def _cast_array(values: np.ndarray | pa.Array | list, kind: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, kind)
    return values.cast(options=pc.CastOptions(kind, allow_invalid_utf8=True))
