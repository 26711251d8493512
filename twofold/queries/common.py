"""Data loaders and output path helpers shared across queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from twofold import datasets
from twofold.datasets import PASSENGERS, PATIENTS
from twofold.models.classifier import Classifier, FittedClassifier
from twofold.models.naive_bayes import GaussianNB
from twofold.operators.cleaning import drop_duplicates
from twofold.operators.labels import filter_labelled
from twofold.runtime.storage import checkpoint, new_shared_path
from twofold.sources.csv import CsvExports
from twofold.sources.tables import load_table

EXPORT_FORMATS = {
    "passenger_files": datasets.PASSENGER_CSV,
    "student_files": datasets.STUDENT_CSV,
    "patient_files": datasets.PATIENT_CSV,
}

_log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if set, otherwise a new path in shared storage."""
    folder = out_dir or new_shared_path(spark, job_name)
    _log.info("%s writes to %s", job_name, folder)
    return folder


def load_csv_exports(spark: SparkSession, sf_dir: str, table_name: str) -> CsvExports:
    """Load the CSV exports stored in one of the ``EXPORT_FORMATS`` tables."""
    return CsvExports.from_table(
        load_table(spark, sf_dir, table_name), EXPORT_FORMATS[table_name]
    )


def load_distinct_passengers(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    """Load deduplicated passengers with their ID, features, label and any extra columns."""
    passengers = load_table(spark, sf_dir, "passengers").select(
        *PASSENGERS.columns, *extra_columns
    )
    return checkpoint(drop_duplicates(passengers))


def load_labelled_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load patients with a known one-year outcome."""
    return filter_labelled(load_table(spark, sf_dir, "patients"), PATIENTS.label)


def load_labelled_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all students with a binary target, where 1 indicates dropout."""
    return datasets.with_dropout_label(load_table(spark, sf_dir, "students"))


def fit_survival_model(spark: SparkSession, sf_dir: str) -> FittedClassifier:
    """Fit Gaussian naive Bayes on all labelled patients, for scoring admissions."""
    return Classifier(PATIENTS, GaussianNB()).fit(load_labelled_patients(spark, sf_dir))
