"""Streaming jobs. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from twofold.functions.sql import literal, quote_identifiers
from twofold.functions.values import as_number
from twofold.models.classifier import FittedClassifier
from twofold.operators.cleaning import nan_to_null
from twofold.operators.evaluation import (
    auc_from_counts,
    counts_by_score,
    threshold_metrics,
)
from twofold.operators.scores import select_valid_scores
from twofold.runtime.tasks import ship_package
from twofold.sources.csv import STATUS, CsvExports
from twofold.streaming.sinks import AppendOnlyTable, SummaryTable, UpsertTable


def ingest_exports(
    exports: CsvExports, schema: Mapping[str, str], folder: str
) -> AppendOnlyTable:
    """Parse incoming files once into valid and quarantined records; see ``ParsedRecords``.

    Both are partitions of the same sink, so a file's records become visible atomically.
    """
    return AppendOnlyTable(exports.read(schema).lines, folder, partition_by=[STATUS])


def distinct_rows(df: DataFrame, folder: str) -> AppendOnlyTable:
    """Deduplicate a stream into an append-only table, treating NaN as null.

    Spark shuffles every row to its state store partition, so duplicates are first removed within
    each Arrow batch. A heavily duplicated row would otherwise skew that partition.
    """
    ship_package(df.sparkSession)
    clean_df = nan_to_null(df)
    return AppendOnlyTable(
        clean_df.mapInArrow(
            _deduplicate_within_batches, clean_df.schema
        ).dropDuplicates(),
        folder,
    )


def current_predictions(
    df: DataFrame,
    model_path: str,
    keys: Sequence[str],
    order: Sequence[str],
    folder: str,
) -> UpsertTable:
    """Score rows with a saved model and keep the latest prediction per key, ranked by ``order``.

    The upsert sink resolves the latest record, so the streaming query is stateless.
    """
    scored_df = FittedClassifier.load(model_path).transform(df)
    predictions_df = scored_df.select(
        *quote_identifiers([*keys, *order]), "probability", "prediction"
    )
    return UpsertTable(predictions_df, folder, keys, quote_identifiers(order))


def daily_metrics(score_log_df: DataFrame, folder: str) -> UpsertTable:
    """Compute confusion matrix counts and derived metrics per ``model_id`` and ``day``."""
    keys = ["model_id", "day"]
    scored_df = select_valid_scores(score_log_df).withColumn(
        "day", to_date("scored_at")
    )
    return UpsertTable(threshold_metrics(scored_df, keys), folder, keys)


def running_aucs(score_log_df: DataFrame, folder: str) -> SummaryTable:
    """Compute exact AUC per ``model_id`` and ``day``, plus an all-days rollup with null ``day``."""

    def compute_aucs(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("n_positive", "n_negative"))
        expanded_df = counts_df.withColumn(
            "day", expr("explode(array_distinct(array(day, NULL)))")
        )
        return auc_from_counts(
            expanded_df.groupBy(*keys, "score").agg(*sum_exprs), keys
        )

    keys = ["model_id", "day"]
    scored_df = select_valid_scores(score_log_df).withColumn(
        "day", to_date("scored_at")
    )
    return SummaryTable(
        scored_df, folder, lambda df: counts_by_score(df, keys), compute_aucs
    )


def feature_moments(df: DataFrame, columns: Sequence[str], folder: str) -> UpsertTable:
    """Compute running counts, mean and population standard deviation per numeric feature."""
    stack_args = ", ".join(f"{literal(name)}, {as_number(name)}" for name in columns)
    moments_df = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (feature, value)")
        .groupBy("feature")
        .agg(
            expr("count(value) AS n_values"),
            expr("count_if(value IS NULL) AS n_missing"),
            expr("avg(value) AS mean"),
            expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"),
        )
    )
    return UpsertTable(moments_df, folder, ["feature"])


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()
