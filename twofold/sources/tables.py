"""Read Parquet tables and publish versioned outputs without overwriting existing data.

Each publish writes a new ``version=N`` subfolder that becomes visible only once marked complete.
A failed job therefore leaves the previous version readable, and a job can read the table it is
about to replace. Cleanup of old versions is left to the owner's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.runtime.storage import find, move, write_file
from twofold.runtime.tasks import run_concurrently

VERSION = "version"
_COMPLETE = "_COMPLETE"


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of statistics or model parameters, using Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def list_complete_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the paths of complete versions, keyed by version number, oldest first."""
    versions = sorted(
        map(_parse_version, find(spark, f"{folder}/{VERSION}=*/{_COMPLETE}"))
    )
    return {version: f"{folder}/{VERSION}={version}" for version in versions}


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version in ``folder``."""
    versions = list_complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return versions[max(versions)]


@contextmanager
def next_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next version's output path and mark it complete if the block succeeds."""
    version = (
        max(map(_parse_version, find(spark, f"{folder}/{VERSION}=*")), default=0) + 1
    )
    path = f"{folder}/{VERSION}={version}"
    yield path
    write_file(spark, f"{path}/{_COMPLETE}", b"")


def publish(
    table: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``table`` as the next version in ``folder`` and read it back."""
    spark = table.sparkSession
    with next_version(spark, folder) as path:
        table.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(table.schema).parquet(path)


def replace_table(
    table: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``folder`` with a plain Parquet table, for readers that do not support versioning.

    Data is staged in a sibling folder and renamed into place, so readers never see mixed or partial
    output. Any previous table is kept as a backup in a hidden sibling folder that readers ignore.
    """
    spark, (parent, _, name) = table.sparkSession, folder.rpartition("/")
    staging_prefix = f"{parent or '.'}/_{name}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(f"{staging_prefix}-new", partitionBy=list(partition_by) or None)
    if find(spark, folder):
        move(spark, folder, f"{staging_prefix}-old")
    move(spark, f"{staging_prefix}-new", folder)
    return spark.read.schema(table.schema).parquet(folder)


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish tables concurrently, each to a subfolder named after it."""
    writes = [
        partial(publish, table, f"{folder}/{name}") for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def publish_stage(spark: SparkSession, stage: MLWritable, folder: str) -> str:
    """Save a fitted model as the next version in ``folder`` and return its path."""
    with next_version(spark, folder) as path:
        stage.write().session(spark).save(path)
    return path


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete version of a published table."""
    return spark.read.parquet(current_version(spark, folder))


def _parse_version(path: str) -> int:
    return int(path.rpartition(f"/{VERSION}=")[2].partition("/")[0])
