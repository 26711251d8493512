"""Data cleaning and label preparation queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from twofold import datasets
from twofold.datasets import PASSENGERS, PATIENTS, STUDENTS
from twofold.operators import cleaning, labels, roles
from twofold.plans.training_data import merge_into
from twofold.queries.common import load_labelled_students, resolve_output_folder
from twofold.sources.tables import load_table, publish, create_small_table


def drop_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passenger rows so that duplicates do not get extra weight in training."""
    return cleaning.drop_duplicates(load_table(spark, sf_dir, "passengers"))


def drop_all_null_columns(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the patient table without its all-null columns and report which columns were kept."""
    patients = load_table(spark, sf_dir, "patients")
    counts = cleaning.count_non_missing(patients)
    folder = resolve_output_folder(spark, out_dir, "filled_columns")
    publish(cleaning.drop_empty_columns(patients, counts), f"{folder}/patients")
    return create_small_table(
        spark,
        [
            (name, position, n, n > 0)
            for position, (name, n) in enumerate(counts.items())
        ],
        "column_name STRING, position INT, n_values BIGINT, kept BOOLEAN",
    )


def features_and_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each passenger's features and label, dropping name, ticket and cabin identifiers."""
    passengers = load_table(spark, sf_dir, "passengers")
    return roles.features_and_label(
        passengers, PASSENGERS.label, drop=["name", "ticket", "cabin"]
    )


def prepare_patients(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the patient key, feature and label columns, cast to model input types."""
    patients = cleaning.drop_by_prefix(
        load_table(spark, sf_dir, "patients"), datasets.OVERFLOW_COLUMN_PREFIX
    )
    patients = cleaning.drop_if_present(patients, "patient_id")
    column_roles = roles.resolve_declared_roles(
        patients,
        PATIENTS.label,
        PATIENTS.categorical,
        key=PATIENTS.key,
        upper_case=PATIENTS.upper_case,
    )
    folder = resolve_output_folder(spark, out_dir, "prepared")
    return publish(
        roles.select_model_columns(patients, column_roles), f"{folder}/patients"
    )


def binarize_label(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a binary label (1 = dropout) for each student and write the class counts."""
    students = load_labelled_students(spark, sf_dir).selectExpr(
        "student_id", "target AS label"
    )
    folder = resolve_output_folder(spark, out_dir, "dropout_label")
    publish(labels.class_counts(students, "label"), f"{folder}/class_counts")
    return students


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each student's target as an integer, using -1 for missing values."""
    students = load_table(spark, sf_dir, "students").select("student_id", "target")
    return labels.encode_label(students, "target")


def validate_labels(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each dataset has both classes and quarantine rows without a valid label."""
    sources = {
        "patients": (load_table(spark, sf_dir, "patients"), PATIENTS),
        "passengers": (load_table(spark, sf_dir, "passengers"), PASSENGERS),
        "students": (load_labelled_students(spark, sf_dir), STUDENTS),
    }
    summary_dfs, invalid_dfs = [], []
    for name, (df, column_roles) in sources.items():
        source_expr = f"'{name}' AS source"
        id_expr = f"{column_roles.key[0]} AS id"
        summary_dfs.append(
            labels.check_labels(df, column_roles.label).selectExpr(source_expr, "*")
        )
        invalid_dfs.append(
            labels.filter_unlabelled(df, column_roles.label).selectExpr(
                source_expr, id_expr, "reason"
            )
        )
    folder = resolve_output_folder(spark, out_dir, "label_check")
    publish(reduce(DataFrame.union, invalid_dfs), f"{folder}/unlabelled")
    return reduce(DataFrame.union, summary_dfs)


def refresh_training_table(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert admissions with a known outcome into the stored patient table and return it."""
    patients = cleaning.drop_by_prefix(
        load_table(spark, sf_dir, "patients"), datasets.OVERFLOW_COLUMN_PREFIX
    )
    labelled_admissions = datasets.admissions_with_outcome(
        load_table(spark, sf_dir, "admissions"), load_table(spark, sf_dir, "followups")
    )
    return merge_into(
        f"{resolve_output_folder(spark, out_dir, 'training_table')}/patients",
        cleaning.nan_to_null(labelled_admissions),
        PATIENTS.key,
        initial=cleaning.nan_to_null(patients),
    )
