"""Queries that load raw CSV exports into typed DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twofold.datasets import PASSENGER_FIELDS, PATIENT_FIELDS, STUDENT_FIELDS
from twofold.queries.common import (
    EXPORT_FORMATS,
    load_csv_exports,
    resolve_output_folder,
)
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import create_small_table


def csv_scan(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the comma-delimited passenger exports, quarantining malformed records."""
    return _scan(spark, sf_dir, "passenger_files", PASSENGER_FIELDS, out_dir)


def csv_scan_delimiter(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the semicolon-delimited student exports, quarantining malformed records."""
    return _scan(spark, sf_dir, "student_files", STUDENT_FIELDS, out_dir)


def csv_scan_encoding(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the Latin-1 encoded patient exports, quarantining malformed records."""
    return _scan(spark, sf_dir, "patient_files", PATIENT_FIELDS, out_dir)


def csv_infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column names and types for the three CSV sources, using all of their records."""

    def infer_schema(source: str) -> list[tuple]:
        return [
            (source, *column)
            for column in load_csv_exports(spark, sf_dir, source).infer_columns()
        ]

    schemas = run_concurrently(
        spark, *(partial(infer_schema, source) for source in EXPORT_FORMATS)
    )
    return create_small_table(
        spark,
        [column for schema in schemas for column in schema],
        "source STRING, position INT, column_name STRING, inferred_type STRING, n_values BIGINT",
    )


def _scan(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    fields: Mapping[str, str],
    out_dir: str | None,
) -> DataFrame:
    records = load_csv_exports(spark, sf_dir, table).read(fields)
    return records.publish(
        f"{resolve_output_folder(spark, out_dir, table)}/records"
    ).kept("file_id")
