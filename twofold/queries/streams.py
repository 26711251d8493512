"""Queries that run the streaming jobs on stored tables replayed as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twofold.datasets import ADMISSION_ORDER, PATIENT_CSV, PATIENT_FIELDS, PATIENTS
from twofold.functions.values import is_binary
from twofold.queries.common import fit_survival_model, resolve_output_folder
from twofold.sources.csv import FILE, KEPT, REJECTED, STATUS, CsvExports
from twofold.sources.tables import (
    list_complete_versions,
    current_version,
    publish_stage,
    create_small_table,
    table_path,
)
from twofold.streaming import jobs
from twofold.streaming.feeds import replay_table_as_stream
from twofold.streaming.sinks import process_available_and_read


def stream_csv_ingest(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of patient exports and count kept, rejected and labelled records per file."""
    folder = resolve_output_folder(spark, out_dir, "ingest")
    files = replay_table_as_stream(spark, table_path(sf_dir, "patient_files"), folder)
    exports = CsvExports.from_table(files, PATIENT_CSV)
    records = process_available_and_read(
        jobs.ingest_exports(exports, PATIENT_FIELDS, folder)
    )
    return records.groupBy(expr(f"{FILE} AS file_id")).agg(
        expr(f"count_if({STATUS} = '{KEPT}') AS n_kept"),
        expr(f"count_if({STATUS} = '{REJECTED}') AS n_rejected"),
        expr(
            f"count_if({STATUS} = '{KEPT}' AND {is_binary(PATIENTS.label)}) AS n_labelled"
        ),
    )


def stream_drop_duplicates(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of passenger rows, regardless of how late duplicates arrive."""
    folder = resolve_output_folder(spark, out_dir, "distinct_rows")
    passengers = replay_table_as_stream(spark, table_path(sf_dir, "passengers"), folder)
    return process_available_and_read(jobs.distinct_rows(passengers, folder))


def stream_predict(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of admissions and return the latest survival prediction per care situation.

    The model is trained on the first run and reused by later runs with the same output folder.
    """
    folder = resolve_output_folder(spark, out_dir, "current_predictions")
    if not list_complete_versions(spark, f"{folder}/model"):
        publish_stage(spark, fit_survival_model(spark, sf_dir), f"{folder}/model")
    model_path = current_version(spark, f"{folder}/model")
    admissions = replay_table_as_stream(spark, table_path(sf_dir, "admissions"), folder)
    sink = jobs.current_predictions(
        admissions, model_path, PATIENTS.key, ADMISSION_ORDER, folder
    )
    return process_available_and_read(sink).drop("recorded_at")


def stream_metrics(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily metrics per model from a stream of scores, including late-arriving rows."""
    folder = resolve_output_folder(spark, out_dir, "daily_metrics")
    scores = replay_table_as_stream(spark, table_path(sf_dir, "model_scores"), folder)
    return process_available_and_read(jobs.daily_metrics(scores, folder))


def stream_roc_auc(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the exact daily and overall ROC AUC per model over a stream of scores."""
    folder = resolve_output_folder(spark, out_dir, "running_aucs")
    scores = replay_table_as_stream(spark, table_path(sf_dir, "model_scores"), folder)
    return process_available_and_read(jobs.running_aucs(scores, folder))


def stream_feature_moments(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each numeric feature's running mean and standard deviation as admissions arrive."""
    folder = resolve_output_folder(spark, out_dir, "feature_moments")
    admissions = replay_table_as_stream(spark, table_path(sf_dir, "admissions"), folder)
    moments = process_available_and_read(
        jobs.feature_moments(admissions, PATIENTS.numeric, folder)
    )
    features = create_small_table(spark, zip(PATIENTS.numeric), "feature STRING")
    return features.join(moments, "feature", "left").fillna(
        0, ["n_values", "n_missing"]
    )
